"""Returns, volume features and technical indicators.

Each operator takes bars from `clean_bars` and adds columns, so operators can be chained with
`DataFrame.transform`. Offsets and windows are measured in rows, not days. Windows containing a
missing value and divisions by zero produce null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.functions.sql import with_columns, double_literal
from tickertone.functions.windows import DAILY, SeriesWindow
from tickertone.operators import smoothing
from tickertone.operators.cleaning import drop_incomplete
from tickertone.operators.rolling import RollingStat, rolling
from tickertone.schemas import PRICE_FEATURES

# Default window lengths (in bars) and Bollinger Band width (in standard deviations).
PRICE_WINDOWS = (5, 10, 20)
VOLUME_WINDOWS = (5, 20)
EMA_SPANS = (10, 20)
MACD_SPANS = (12, 26, 9)
RSI_ROWS = 14
BOLLINGER_ROWS = 20
BOLLINGER_DEVIATIONS = 2

# If these features are non-null, all 40 are: for example, 20 consecutive returns guarantee every
# moving average of the close. Checking only these lets Spark prune the other windows from queries
# that do not select them.
REQUIRED_FEATURES = (
    *("price_change_5d", "price_change_10d", "price_change_20d", "volatility_20d"),
    *("volume_change", "volume_ratio_5d", "volume_ratio_20d"),
    *("high_low_ratio", "open_close_ratio", "rsi_14", "bollinger_position"),
)


def _relative_change(value: str, base: str) -> str:
    return f"try_divide({value}, {base}) - 1"


def log_return(bars: DataFrame, series: SeriesWindow = DAILY) -> DataFrame:
    """Add `log_return`, the natural log of the ratio of the close to the previous close."""
    return with_columns(
        bars, log_return=f"ln(try_divide(close, {series.lag('close')}))"
    )


def _with_returns(bars: DataFrame, series: SeriesWindow) -> DataFrame:
    return bars if "log_return" in bars.columns else log_return(bars, series)


def lagged_returns(
    bars: DataFrame, lags: Sequence[int] = (1, 2, 3, 5), series: SeriesWindow = DAILY
) -> DataFrame:
    """Add `return_lag_K`, the log return lagged by K rows."""
    lagged = {
        f"return_lag_{offset}": series.lag("log_return", offset) for offset in lags
    }
    return with_columns(_with_returns(bars, series), **lagged)


def price_change(
    bars: DataFrame,
    periods: Sequence[int] = PRICE_WINDOWS,
    series: SeriesWindow = DAILY,
) -> DataFrame:
    """Add `price_change_Nd`, the relative change in the close over N rows."""
    changes = {
        f"price_change_{n}d": _relative_change("close", series.lag("close", n))
        for n in periods
    }
    return with_columns(bars, **changes)


def intraday_ratios(bars: DataFrame) -> DataFrame:
    """Add the high-low range relative to the close, and the open-to-close return."""
    return with_columns(
        bars,
        high_low_ratio="try_divide(high - low, close)",
        open_close_ratio="try_divide(close - open, open)",
    )


def _volatility_specs(windows: Sequence[int]) -> dict[str, RollingStat]:
    return {
        f"volatility_{n}d": RollingStat("deviation", "log_return", n) for n in windows
    }


def volatility(
    bars: DataFrame,
    windows: Sequence[int] = PRICE_WINDOWS,
    series: SeriesWindow = DAILY,
) -> DataFrame:
    """Add `volatility_Nd`, the sample standard deviation of the last N log returns (not annualised)."""
    return rolling(_with_returns(bars, series), _volatility_specs(windows), series)


def volume_change(bars: DataFrame, series: SeriesWindow = DAILY) -> DataFrame:
    """Add `volume_change`, the relative change in volume from the previous row."""
    return with_columns(
        bars, volume_change=_relative_change("volume", series.lag("volume"))
    )


def _volume_ma_specs(windows: Sequence[int]) -> dict[str, RollingStat]:
    return {f"volume_ma_{n}": RollingStat("mean", "volume", n) for n in windows}


def volume_ma(
    bars: DataFrame,
    windows: Sequence[int] = VOLUME_WINDOWS,
    series: SeriesWindow = DAILY,
) -> DataFrame:
    """Add `volume_ma_N`, the moving average of volume over the last N rows."""
    return rolling(bars, _volume_ma_specs(windows), series)


def volume_ratio(bars: DataFrame, windows: Sequence[int] = VOLUME_WINDOWS) -> DataFrame:
    """Add `volume_ratio_Nd`, the ratio of volume to its moving average. Apply after `volume_ma`."""
    ratios = {
        f"volume_ratio_{n}d": f"try_divide(volume, volume_ma_{n})" for n in windows
    }
    return with_columns(bars, **ratios)


def price_volume_trend(bars: DataFrame, series: SeriesWindow = DAILY) -> DataFrame:
    """Add `price_volume_trend`, each row's log return times its volume (not cumulative)."""
    return with_columns(
        _with_returns(bars, series), price_volume_trend="log_return * volume"
    )


def _sma_specs(windows: Sequence[int]) -> dict[str, RollingStat]:
    return {f"sma_{n}": RollingStat("mean", "close", n) for n in windows}


def sma(
    bars: DataFrame,
    windows: Sequence[int] = PRICE_WINDOWS,
    series: SeriesWindow = DAILY,
) -> DataFrame:
    """Add `sma_N`, the simple moving average of the close over the last N rows."""
    return rolling(bars, _sma_specs(windows), series)


def price_to_sma(bars: DataFrame, windows: Sequence[int] = (5, 20)) -> DataFrame:
    """Add `price_to_sma_N`, the close's relative difference from its SMA. Apply after `sma`."""
    return with_columns(
        bars,
        **{f"price_to_sma_{n}": _relative_change("close", f"sma_{n}") for n in windows},
    )


def _ema_specs(spans: Sequence[int]) -> smoothing.EmaSpecs:
    return {f"_ema_{span}": ("close", span) for span in spans}


def _ema_columns(spans: Sequence[int]) -> dict[str, str]:
    return {f"ema_{span}": f"_ema_{span}" for span in spans}


def _macd_columns(macd_line: str) -> dict[str, str]:
    return {
        "macd": macd_line,
        "macd_signal": "_signal",
        "macd_hist": f"{macd_line} - _signal",
    }


def ema(
    bars: DataFrame, spans: Sequence[int] = EMA_SPANS, series: SeriesWindow = DAILY
) -> DataFrame:
    """Add `ema_N`, the exponential moving average with span N over all closes to date."""
    layers = [_ema_specs(spans)]
    return smoothing.exponential_averages(
        bars, layers, _ema_columns(spans), series=series
    )


def macd(
    bars: DataFrame,
    spans: tuple[int, int, int] = MACD_SPANS,
    series: SeriesWindow = DAILY,
    *,
    ema_spans: Sequence[int] = (),
) -> DataFrame:
    """Add `macd`, `macd_signal` and `macd_hist` for the fast, slow and signal `spans`.

    Pass `ema_spans` to also compute the `ema` columns in the same pass.
    """
    fast, slow, signal = spans
    macd_line = f"_ema_{fast} - _ema_{slow}"
    layers = [_ema_specs([fast, slow, *ema_spans]), {"_signal": (macd_line, signal)}]
    columns = _ema_columns(ema_spans) | _macd_columns(macd_line)
    return smoothing.exponential_averages(bars, layers, columns, series=series)


def resume_ema_and_macd(bars: DataFrame, series: SeriesWindow = DAILY) -> DataFrame:
    """Compute the `ema` and `macd` columns incrementally from saved state.

    A series may start with already processed `lead_in` rows. The last of these holds the saved
    state in `averages`, which is null in all other input rows. In the output, `averages` holds
    the state after each close.
    """
    fast, slow, signal = MACD_SPANS
    macd_line = f"_ema_{fast} - _ema_{slow}"
    base_layers = [
        _ema_specs([fast, slow, *EMA_SPANS]),
        {"_signal": (macd_line, signal)},
    ]
    state_columns = [name for layer in base_layers for name in layer]
    # An EMA is seeded with its first input, so substitute the saved state for that row's value.
    layers = [
        {
            name: (f"nvl(averages[{state_columns.index(name)}], {expr})", span)
            for name, (expr, span) in layer.items()
        }
        for layer in base_layers
    ]
    columns = _ema_columns(EMA_SPANS) | _macd_columns(macd_line)
    output_columns = {
        name: f"if(close IS NULL, NULL, {expr})" for name, expr in columns.items()
    }
    output_columns["averages"] = (
        f"if(_signal IS NULL, NULL, array({', '.join(state_columns)}))"
    )
    presence_expr = "if(lead_in, averages[0], close)"
    return smoothing.exponential_averages(
        bars, layers, output_columns, presence_expr, series
    )


def _with_ema_and_macd(bars: DataFrame, series: SeriesWindow) -> DataFrame:
    missing_columns = {*_ema_columns(EMA_SPANS), "macd"} - set(bars.columns)
    return macd(bars, series=series, ema_spans=EMA_SPANS) if missing_columns else bars


def _with_gains_and_losses(bars: DataFrame, series: SeriesWindow) -> DataFrame:
    prev_close = series.lag("close")
    # `greatest` skips nulls, so a null price change is treated as zero.
    return with_columns(
        bars,
        _gain=f"greatest(close - {prev_close}, 0D)",
        _loss=f"greatest({prev_close} - close, 0D)",
    )


def _rsi_specs(rows: int) -> dict[str, RollingStat]:
    return {
        "_gains": RollingStat("mean", "_gain", rows),
        "_losses": RollingStat("mean", "_loss", rows),
    }


def _with_rsi(averaged: DataFrame, rows: int) -> DataFrame:
    bars_with_rsi = with_columns(
        averaged, **{f"rsi_{rows}": "100 * try_divide(_gains, _gains + _losses)"}
    )
    return bars_with_rsi.drop("_gain", "_loss", "_gains", "_losses")


def rsi(
    bars: DataFrame, rows: int = RSI_ROWS, series: SeriesWindow = DAILY
) -> DataFrame:
    """Add `rsi_N`, the relative strength index over the last N rows, without Wilder's smoothing.

    Null price changes are treated as zero. A window with no price movement produces null.
    """
    return _with_rsi(
        rolling(_with_gains_and_losses(bars, series), _rsi_specs(rows), series), rows
    )


def _bollinger_specs(rows: int) -> dict[str, RollingStat]:
    return {
        "bollinger_mid": RollingStat("mean", "close", rows),
        "_deviation": RollingStat("deviation", "close", rows),
    }


def _with_bollinger_bands(averaged: DataFrame, deviations: float) -> DataFrame:
    band_offset = f"{double_literal(deviations)} * _deviation"
    return with_columns(
        averaged,
        bollinger_upper=f"bollinger_mid + {band_offset}",
        bollinger_lower=f"bollinger_mid - {band_offset}",
    ).drop("_deviation")


def bollinger_bands(
    bars: DataFrame,
    rows: int = BOLLINGER_ROWS,
    deviations: float = BOLLINGER_DEVIATIONS,
    series: SeriesWindow = DAILY,
) -> DataFrame:
    """Add the SMA of the close and bands `deviations` sample standard deviations above and below it."""
    return _with_bollinger_bands(
        rolling(bars, _bollinger_specs(rows), series), deviations
    )


def bollinger_position(bars: DataFrame) -> DataFrame:
    """Add the relative band width and the close's position (%B). Apply after `bollinger_bands`."""
    width = "bollinger_upper - bollinger_lower"
    return with_columns(
        bars,
        bollinger_width=f"try_divide({width}, bollinger_mid)",
        bollinger_position=f"try_divide(close - bollinger_lower, {width})",
    )


def next_day_target(
    bars: DataFrame, unknown: int | None = 0, series: SeriesWindow = DAILY
) -> DataFrame:
    """Add the `target` label: 1 if the next row closes higher, otherwise 0.

    If the direction is undefined, as on the last row, the label is `unknown`; pass None for null.
    """
    is_up = f"int(try_divide({series.lead('close')}, close) > 1)"
    return with_columns(
        bars, target=is_up if unknown is None else f"coalesce({is_up}, {unknown})"
    )


def all_indicators(bars: DataFrame, series: SeriesWindow = DAILY) -> DataFrame:
    """Compute all 40 price features and the label for every bar, including warm-up rows.

    Equivalent to chaining the operators above, but all rolling windows share their passes and
    rows stay narrow until the last pass. Columns from `resume_ema_and_macd` are reused if present.
    """
    rolling_specs = (
        _sma_specs(PRICE_WINDOWS)
        | _volatility_specs(PRICE_WINDOWS)
        | _volume_ma_specs(VOLUME_WINDOWS)
        | _rsi_specs(RSI_ROWS)
        | _bollinger_specs(BOLLINGER_ROWS)
    )
    return (
        bars.transform(log_return, series)
        .transform(_with_gains_and_losses, series)
        .transform(_with_ema_and_macd, series)
        .transform(rolling, rolling_specs, series)
        .transform(lagged_returns, series=series)
        .transform(price_change, series=series)
        .transform(volume_change, series)
        .transform(next_day_target, series=series)
        .transform(intraday_ratios)
        .transform(price_volume_trend, series)
        .transform(_with_rsi, RSI_ROWS)
        .transform(_with_bollinger_bands, BOLLINGER_DEVIATIONS)
        .transform(bollinger_position)
        .transform(volume_ratio)
        .transform(price_to_sma)
    )


def price_features(
    bars: DataFrame, series: SeriesWindow = DAILY, carry: Sequence[str] = ()
) -> DataFrame:
    """Build the feature table: bars with all 40 features, plus the `target` and `carry` columns.

    Features are computed on the full series before filtering, so a clean series loses only its
    first 20 (warm-up) bars.
    """
    return select_complete_rows(all_indicators(bars, series), series, carry)


def select_complete_rows(
    rows: DataFrame, series: SeriesWindow = DAILY, carry: Sequence[str] = ()
) -> DataFrame:
    """Drop incomplete rows from `all_indicators` output and select the `price_features` columns."""
    complete = drop_incomplete(rows, REQUIRED_FEATURES)
    return complete.selectExpr(
        *series.keys, series.order, *PRICE_FEATURES, "target", *carry
    )
