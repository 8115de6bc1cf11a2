"""The desk's calculations, implemented as DataFrame transformations.

Inputs must match their declared schemas, and doubles must be finite or null. `Tables.read` and
`bursar.sources.schemas.conform_to_schema` guarantee both.
"""
