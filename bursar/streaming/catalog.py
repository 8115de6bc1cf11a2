"""Registry of streaming jobs, keyed by name."""

from bursar.streaming.base import StreamJob
from bursar.streaming.breaks import BreakAlerts
from bursar.streaming.monitor import InventoryMonitor
from bursar.streaming.overdue import OverdueQuotes
from bursar.streaming.prices import PriceMarks, PriceStore
from bursar.streaming.totals import (
    FundingIncome,
    LedgerBalances,
    ReconciledAssets,
    TradedVolume,
)

STREAMS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        InventoryMonitor,
        ReconciledAssets,
        BreakAlerts,
        FundingIncome,
        LedgerBalances,
        TradedVolume,
        PriceStore,
        PriceMarks,
        OverdueQuotes,
    )
}
