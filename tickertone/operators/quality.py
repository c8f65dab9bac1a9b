"""Data quality checks and profiling for the inputs and feature tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.functions.scalars import full_text, has_text
from tickertone.functions.sql import (
    with_columns,
    double_literal,
    alias_columns,
    pearson,
    percent,
)
from tickertone.functions.windows import DAILY
from tickertone.operators.cleaning import NO_SECTOR, attach_sector, is_complete
from tickertone.operators.indicators import REQUIRED_FEATURES
from tickertone.operators.sentiment import join_price_sentiment
from tickertone.schemas import ALL_FEATURES

# Standard deviations and polarities smaller than this are treated as floating-point noise.
NOISE_TOLERANCE = 1e-9


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and feature, with `feature` and `value` columns."""
    names = ", ".join(f"'{name}'" for name in features)
    values = ", ".join(f"double({name})" for name in features)
    exploded = df.selectExpr(
        *id_columns, f"posexplode(array({values})) AS (_place, value)"
    )
    return exploded.selectExpr(
        *id_columns, f"array({names})[_place] AS feature", "value"
    )


def status_counts(
    df: DataFrame, by: Sequence[str] = (), count_column: str = "symbols"
) -> DataFrame:
    """Count rows by `status`."""
    return df.groupBy(*by, "status").agg(*alias_columns(**{count_column: "count(*)"}))


def run_status(universe: DataFrame, output: DataFrame) -> DataFrame:
    """Return a stage's status per symbol: 'ok' if present in its output, else 'no_rows'."""
    output_symbols = output.selectExpr("symbol", "true AS _produced").distinct()
    symbols = universe.join(output_symbols, "symbol", "full")
    return symbols.selectExpr("symbol", "if(_produced, 'ok', 'no_rows') AS status")


def news_status(news: DataFrame) -> DataFrame:
    """Count total, undated and scorable news rows per symbol, and derive its `status`."""
    counts = (
        news.withColumn("_usable", has_text(full_text()))
        .groupBy("symbol")
        .agg(
            *alias_columns(
                news_rows="count(*)",
                undated_rows="count_if(ts IS NULL)",
                scorable_rows="count_if(ts IS NOT NULL AND _usable)",
            )
        )
    )
    return with_columns(counts, status="if(scorable_rows > 0, 'processed', 'no_text')")


def input_status(universe: DataFrame, bars: DataFrame, news: DataFrame) -> DataFrame:
    """Return each symbol's input counts and the first reason a study would skip it, if any."""
    bar_counts = bars.groupBy("symbol").agg(
        *alias_columns(bar_days="count(DISTINCT date)")
    )
    news_counts = news_status(news).drop("status")
    listed = universe.selectExpr("symbol", "true AS _listed")
    symbols = listed.join(bar_counts, "symbol", "full").join(
        news_counts, "symbol", "full"
    )
    return with_columns(
        symbols.fillna(0),
        status="""CASE WHEN _listed IS NULL THEN 'unlisted'
                       WHEN bar_days = 0 THEN 'no_bars'
                       WHEN news_rows = 0 THEN 'no_news'
                       WHEN scorable_rows = 0 THEN 'no_text'
                       ELSE 'ready' END""",
    ).drop("_listed")


def reconcile_inputs(**inputs: DataFrame) -> DataFrame:
    """Mark each symbol 'processed', or 'no_NAME' for the first input it is missing from."""
    tagged = [
        df.selectExpr("symbol", f"'{name}' AS input") for name, df in inputs.items()
    ]
    combined = tagged[0]
    for df in tagged[1:]:
        combined = combined.unionByName(df)
    missing_cases = " ".join(
        f"WHEN NOT any(input = '{name}') THEN 'no_{name}'" for name in inputs
    )
    return combined.groupBy("symbol").agg(
        *alias_columns(status=f"CASE {missing_cases} ELSE 'processed' END")
    )


def row_attrition(df: DataFrame) -> DataFrame:
    """Count each symbol's bars before and after dropping incomplete rows, with the label balance.

    Expects `all_indicators` applied to `clean_bars_with_counts`. Both counts come from a single
    pass that evaluates only the features needed for the completeness check.
    """
    flagged = with_columns(df, _kept=is_complete(REQUIRED_FEATURES))
    counts = flagged.groupBy("symbol").agg(
        *alias_columns(
            raw_rows="sum(copies)",
            rows_before="count(*)",
            rows_after="count_if(_kept)",
            ups="count_if(_kept AND target = 1)",
        )
    )
    return counts.selectExpr(
        *("symbol", "raw_rows", "rows_before", "rows_after"),
        "rows_before - rows_after AS rows_removed",
        "ups",
        "rows_after - ups AS downs",
        f"{percent('ups', 'rows_after')} AS up_pct",
    )


def null_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ("symbol",)
) -> DataFrame:
    """List columns with nulls, with counts per column (`missing`) and group (`group_missing`)."""
    map_entries = ", ".join(f"'{name}', count(*) - count({name})" for name in columns)
    null_counts = df.groupBy(*by).agg(
        *alias_columns(total_rows="count(*)", _missing=f"map({map_entries})")
    )
    with_totals = with_columns(
        null_counts,
        group_missing="aggregate(map_values(_missing), 0L, (a, b) -> a + b)",
    )
    return with_totals.selectExpr(
        *by,
        "explode(_missing) AS (column_name, missing)",
        "total_rows",
        "group_missing",
    ).filter("missing > 0")


def assert_rows(df: DataFrame, condition: str, error_message: str) -> DataFrame:
    """Add a lazy check to a daily table that raises on the first row violating `condition`."""
    error_expr = f"raise_error(concat_ws(' ', '{error_message}:', symbol, date))"
    return df.filter(f"if({condition}, true, {error_expr})")


def merge_with_validation(prices: DataFrame, features: DataFrame) -> DataFrame:
    """Run `join_price_sentiment` on stored tables, lazily checking for duplicates and nulls.

    The left join preserves the row count only if no trading day has multiple news feature rows.
    """
    # Detect duplicates with a lag to avoid the overhead of one window partition per day.
    flagged = with_columns(features, _repeated=f"date = {DAILY.lag('date')}")
    merged = join_price_sentiment(prices, flagged)
    checked = assert_rows(
        merged, "_repeated IS NOT TRUE", "The merge would repeat a trading day"
    )
    completeness_check = is_complete([*ALL_FEATURES, "target"])
    return assert_rows(
        checked, completeness_check, "The merge left a missing value"
    ).drop("_repeated")


def table_summary(merged: DataFrame, universe: DataFrame) -> DataFrame:
    """Summarise the merged table's row count, date range and news coverage per listed symbol."""
    symbol_stats = merged.groupBy("symbol").agg(
        *alias_columns(
            total_rows="count(*)",
            date_from="min(date)",
            date_to="max(date)",
            news_days="count_if(news_article_count > 0)",
            articles="sum(news_article_count)",
        )
    )
    return with_columns(
        universe.select("symbol", "ordinal")
        .join(symbol_stats, "symbol", "left")
        .fillna(0),
        total_features=str(len(merged.columns) - 1),
        status="if(total_rows > 0, 'Success', 'No data')",
    )


def describe_features(daily: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact summary statistics and quartiles per symbol and feature of a daily table.

    Each group has at most one value per day. For unbounded groups see `profiles.box_stats`.
    """
    quartiles = "percentile(value, array(0.25, 0.5, 0.75))"
    return (
        unpivot_features(daily, features, ["symbol"])
        .groupBy("symbol", "feature")
        .agg(
            *alias_columns(
                n="count(value)",
                mean_value="avg(value)",
                std_value="stddev_samp(value)",
                min_value="min(value)",
                q25=f"{quartiles}[0]",
                q50=f"{quartiles}[1]",
                q75=f"{quartiles}[2]",
                max_value="max(value)",
            )
        )
    )


def approximate_quartiles(
    df: DataFrame, features: Sequence[str], sketch_size: int = 10_000
) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of each feature over all rows.

    Each task builds one KLL sketch per feature. At the default size, a quartile's rank error has
    a standard deviation of about 0.01%, a tenth of the 0.1% target tolerance.
    """
    sketches = (
        unpivot_features(df, features, [])
        .groupBy("feature")
        .agg(
            *alias_columns(
                n="count(value)",
                min_value="min(value)",
                _sketch=f"kll_sketch_agg_double(value, {sketch_size})",
                max_value="max(value)",
            )
        )
    )
    quartiles = (
        f"kll_sketch_get_quantile_double(_sketch, 0.{q}D) AS q{q}" for q in (25, 50, 75)
    )
    return sketches.filter("n > 0").selectExpr(
        "feature", "n", "min_value", *quartiles, "max_value"
    )


def return_correlations(merged: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's correlation with the daily return and the label, per symbol."""

    def build_correlation_sql(column: str) -> str:
        has_variance = f"least(stddev_pop(value), stddev_pop({column})) >= {double_literal(NOISE_TOLERANCE)}"
        return f"if({has_variance}, {pearson('value', column)}, NULL)"

    return (
        unpivot_features(merged, features, ["symbol", "log_return", "target"])
        .groupBy("symbol", "feature")
        .agg(
            *alias_columns(
                n="count(*)",
                corr_return=build_correlation_sql("log_return"),
                corr_target=build_correlation_sql("target"),
            )
        )
    )


def direction_by_tone(merged: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute how often the next bar closed higher, by sector and daily news tone."""
    with_tone = with_columns(
        merged,
        tone=f"""CASE WHEN news_article_count = 0 THEN 'no_news'
                      WHEN avg_polarity > {double_literal(NOISE_TOLERANCE)} THEN 'positive'
                      WHEN avg_polarity < {double_literal(-NOISE_TOLERANCE)} THEN 'negative'
                      ELSE 'neutral' END""",
    )
    per_symbol = with_tone.groupBy("symbol", "tone").agg(
        *alias_columns(
            _days="count(*)", _ups="count_if(target = 1)", _returns="sum(log_return)"
        )
    )
    return (
        attach_sector(per_symbol, universe, NO_SECTOR)
        .groupBy("sector", "tone")
        .agg(
            *alias_columns(
                days="sum(_days)",
                symbols="count(*)",
                ups="sum(_ups)",
                up_pct=percent("sum(_ups)", "sum(_days)"),
                mean_return="sum(_returns) / sum(_days)",
            )
        )
    )


def news_coverage(news: DataFrame, universe: DataFrame) -> DataFrame:
    """Count articles, covered symbols and covered symbol-days per sector and month.

    A symbol's distinct days in a month fit in a 31-bit mask, which is mergeable like a sketch but
    exact. Only one row per symbol and month is shuffled, regardless of the number of articles.
    """
    per_symbol = (
        with_columns(
            news.filter("ts IS NOT NULL"), month_start="trunc(to_date(ts), 'month')"
        )
        .groupBy("symbol", "month_start")
        .agg(
            *alias_columns(_articles="count(*)", _days="bit_or(shiftleft(1L, day(ts)))")
        )
    )
    return (
        attach_sector(per_symbol, universe, NO_SECTOR)
        .groupBy("sector", "month_start")
        .agg(
            *alias_columns(
                articles="sum(_articles)",
                symbols="count(*)",
                symbol_days="sum(bit_count(_days))",
            )
        )
    )
