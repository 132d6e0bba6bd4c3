"""Queries that ingest raw source lines and the corrections feed into the landing tables."""

from pyspark.sql import DataFrame, SparkSession

from tabwright import census
from tabwright.plans.ingest import ingest
from tabwright.plans.upserts import merge_feed
from tabwright.queries import _sql as sql
from tabwright.queries._tables import load, get_table_path
from tabwright.session import new_scratch_path
from tabwright.sources.lines import parse_lines


def parse_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line into a typed record, with a status giving the reason for any parse failure."""
    parsed_df = parse_lines(load(spark, data_dir, "source_lines"), census.TABLE_SPEC)
    return parsed_df.select("line_id", "status", *census.TABLE_SPEC.names, "income")


_FIELD = {
    name: f"fields[{position}]"
    for position, name in enumerate([*sql.RAW_COLUMNS, "income"], start=1)
}
_NUMBERS_VALID = " and ".join(
    f"regexp_full_match({_FIELD[name]}, ' *(-?[0-9]{{1,18}})? *')"
    for name in sql.NUMERIC_COLUMNS
)
_VALUES = {
    name: (
        f"try_cast({field} as bigint)"
        if name in sql.NUMERIC_COLUMNS
        else f"nullif({field}, '')"
    )
    for name, field in _FIELD.items()
}
PARSE_SOURCE_LINES_SQL = rf"""
select line_id,
       case when len(fields) is distinct from 15 then 'field_count' when {_NUMBERS_VALID} then 'ok'
            else 'bad_number' end as status,
       {", ".join(f"if(status = 'ok', {value}, null) as {name}" for name, value in _VALUES.items())}
from (select line_id, string_split(regexp_replace(raw_line, '\r$', ''), ',') as fields from source_lines)
"""


def ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stage and return line counts per raw label, along with overall totals."""
    return ingest(
        spark,
        get_table_path(data_dir, "source_lines"),
        new_scratch_path(spark, "landed"),
    )


INGEST_RECORDS_SQL = f"""
with parsed as ({PARSE_SOURCE_LINES_SQL})
select income, count(*) as n_lines, (select count(*) from parsed where status = 'ok') as n_rows, 14 as n_features,
       (select count(*) from parsed where status != 'ok') as n_rejected
from parsed where income is not null group by income
"""


def upsert_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected records into the ingested records and return the result."""
    input_paths = (
        get_table_path(data_dir, table)
        for table in ("census_features", "census_targets", "census_feed")
    )
    return merge_feed(spark, *input_paths, new_scratch_path(spark, "records"))


UPSERT_FEED_RECORDS_SQL = f"""
select row_id, {sql.RAW_COLUMNS_SQL}, income[1] as income, message_id,
       if(row_id in (select row_id from census_features), 'updated', 'inserted') as origin
from census_feed qualify row_number() over (partition by row_id order by sent_at desc, message_id desc) = 1
union all
select row_id, {sql.RAW_COLUMNS_SQL}, income, null, 'landed' from {sql.LABELLED} anti join census_feed using (row_id)
"""
