"""DuckDB SQL equivalents of the jobs in `plans.landing`."""

from tickertone.plans.prices_sql import CLEAN_BARS
from tickertone.schemas import PRICE_COLUMNS

LANDED_NEWS = """
    SELECT universe.symbol, count(news.symbol) AS row_count, count(ts) AS dated_rows,
        min(ts) AS first_ts, max(ts) AS last_ts,
        sum(length(concat(title, description)))::BIGINT AS text_chars,
        if(row_count > 0, 'saved', 'missing') AS status
    FROM universe LEFT JOIN news ON news.symbol = universe.symbol
    GROUP BY universe.symbol"""

LANDED_CANDLES = """
    SELECT universe.symbol, count(ts) AS row_count,
        count(*) FILTER (isfinite(close)) AS priced_rows,
        min(ts) AS first_ts, max(ts) AS last_ts, coalesce(sum(volume), 0)::BIGINT AS total_volume,
        max(close) FILTER (isfinite(close)) AS max_close,
        if(row_count > 0, 'saved', 'missing') AS status
    FROM universe LEFT JOIN candles ON candles.symbol = universe.symbol
    GROUP BY universe.symbol"""

LANDED_DAILY_BARS = f"""
    SELECT symbol, date, symbol || '.NS' AS exchange_symbol, close, high, low, open, volume
    FROM ({CLEAN_BARS})
    WHERE symbol IN (SELECT symbol FROM universe) AND year(date) BETWEEN 2018 AND 2023"""


def _parse_number_sql(col_name: str, sql_type: str) -> str:
    cell = f"trim(cells[list_position(header, '{col_name.capitalize()}')], ' ')"
    number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    is_number = f"regexp_full_match({cell}, '{number_pattern}')"
    return f"if({is_number}, try_cast({cell} AS {sql_type}), NULL) AS {col_name}"


DOWNLOADED_BARS = rf"""
    WITH files AS (
        SELECT path, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS lines
        FROM bar_files WHERE ends_with(path, '_daily_data.csv')),
    split AS (
        SELECT path, generate_subscripts(lines, 1) AS line_no,
            string_split(lines[1], ',') AS header, string_split(unnest(lines), ',') AS cells
        FROM files),
    typed AS (
        SELECT path, line_no, try_cast(cells[1] AS DATE) AS date,
            {", ".join(_parse_number_sql(name, "DOUBLE") for name in PRICE_COLUMNS)},
            {_parse_number_sql("volume", "DECIMAL(38, 18)")}
        FROM split WHERE line_no > 3 AND regexp_full_match(cells[1], '\d\d\d\d-\d\d-\d\d'))
    SELECT path, line_no::INTEGER AS line_no,
        regexp_extract(path, '([^/]*)_daily_data\.csv$', 1) AS symbol, date,
        {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in PRICE_COLUMNS)},
        if(volume = floor(volume), try_cast(volume AS BIGINT), NULL) AS volume
    FROM typed WHERE year(date) > 0"""
