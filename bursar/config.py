"""Treasury desk configuration: asset and account names, limits and calculation options."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Desk:
    """Desk-specific settings used by the calculations.

    Attributes:
        fx_asset: The reporting currency. Its snapshot price is the FX rate, and quotes are priced in it.
        usd_stables: The stable assets pegged to the US dollar.
        settlement_asset: The asset in which funding fees are paid.
        close_hour: The hour at which a reconciliation day ends.
        break_threshold: A gap that changes by more than this value is a break.
        history_length: The number of history dates shown for an asset on the watch list.
        pnl_limit: Alert when open inventory PnL falls below this percentage.
        delta_limit: Alert when the absolute exposure of open inventory exceeds this value.
        margin_band: The trading account's expected margin range, as a fraction of traded volume.
        recompute_nominal: Recompute `diff_nominal` after a correction. By default it keeps the uncorrected gap.
        carry_price: Carry forward the previous price of an asset missing from the later snapshot. By default its
            price is 0, so it is never a break and its loss counts as a price effect.
        prefilter_breaks: Net reward flows only from gaps whose change exceeds the threshold before netting.
            Disable to also report expected flows that never arrived.
        blank_reward_as_zero: Treat a blank reward amount as 0. By default the paired amount is discarded too.
        symmetric_pending: Count pending settlement at both snapshots. By default only the later one counts.
        admit_new_assets: Allow updates to an existing history date to add assets. By default only a new date can.
        one_quote_per_asset: Monitor only each asset's first open quote instead of netting all of them.
    """

    # The desk's stable assets and house accounts.
    fx_asset: str = "EUR"
    usd_stables: tuple[str, ...] = ("FDUSD", "USD", "USDC", "USDT")
    settlement_asset: str = "USDT"
    trading_account: str = "SI"
    farming_account: str = "YIELD_FARM"
    bank_account: str = "BANK"
    client_account: str = "CLIENT"
    custody_account: str = "CLIENT_CUSTODY"

    # The desk's default limits and thresholds.
    close_hour: int = 22
    break_threshold: float = 2000.0
    history_length: int = 20
    pnl_limit: float = -1.0
    delta_limit: float = 100.0
    margin_band: tuple[float, float] = (0.008, 0.01)

    recompute_nominal: bool = False
    carry_price: bool = False
    prefilter_breaks: bool = True
    blank_reward_as_zero: bool = False
    symmetric_pending: bool = False
    admit_new_assets: bool = False
    one_quote_per_asset: bool = False

    def __post_init__(self) -> None:
        if self.break_threshold < 0:
            raise ValueError("break_threshold must not be negative")
        if self.history_length < 1:
            raise ValueError("history_length must be at least 1")
        if not 0 <= self.close_hour < 24:
            raise ValueError("close_hour must be an hour of the day")

    @property
    def stable_assets(self) -> tuple[str, ...]:
        return (self.fx_asset, *self.usd_stables)


DEFAULT_DESK = Desk()
