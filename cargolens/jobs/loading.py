"""Feed, star-building and audit jobs over a folder of tables.

Each job takes the folder holding ``order_feed.parquet`` and the star
tables; load jobs also take the folder they write the star to.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.plans import customers, quality
from cargolens.schemas import CUSTOMER_NATURAL_KEY, FACT_COLUMNS, PRODUCT_NATURAL_KEY, ROUTE
from cargolens.session import fresh_dir
from cargolens.sinks.csv_files import write_csv
from cargolens.sinks.deliveries import SOURCE_LINE, delivered_facts, load_delivery, load_new_star
from cargolens.sinks.star_tables import STAR_TABLES, append_star, table_counts
from cargolens.sources.feed import FEED_CSV_ENCODING, read_feed_csv, read_feed_source, read_raw_feed_csv, type_feed
from cargolens.sources.feed import typed_feed as read_typed_feed
from cargolens.sources.tables import published_deliveries, read_star, read_stored, read_table, table_path

log = logging.getLogger(__name__)

FEED = "order_feed"


def feed_path(tables_dir: str) -> str:
    return table_path(tables_dir, FEED)


def typed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_typed_feed(spark, feed_path(tables_dir))


def new_star(spark: SparkSession, typed: DataFrame, target_dir: str, note: str = "") -> DataFrame:
    """Write the star built from ``typed`` to ``target_dir``, log its row counts and return its fact."""
    built = load_new_star(spark, typed, target_dir, note)
    for name, df in built.tables().items():
        log.info("%s: %d rows added to %s", name, df.count(), target_dir)
    return built.facts


def build_star(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Build the star from the feed, write its four tables and return the fact.

    Without ``target_dir`` the tables go to a fresh folder under the shared folder.
    Fails with nothing added if the target already holds clashing keys.
    """
    return new_star(spark, typed_feed(spark, tables_dir), target_dir or fresh_dir(spark, "star"), feed_path(tables_dir))


def load_csv_delivery(spark: SparkSession, tables_dir: str, delivery: str | None = None, target_dir: str | None = None) -> DataFrame:
    """Load a raw Latin-1 CSV delivery into an empty star and return the fact.

    Empty fields and the usual missing-value texts are null; all other text is kept.
    Without ``delivery``, the feed in ``tables_dir`` is first written as one, in feed order.
    """
    if delivery is None:
        delivery = fresh_dir(spark, "csv_delivery")
        rows = read_feed_source(spark, feed_path(tables_dir)).orderBy("source_seq").drop("source_seq")
        write_csv(rows, delivery, encoding=FEED_CSV_ENCODING)
    typed = type_feed(read_raw_feed_csv(spark, delivery))
    return new_star(spark, typed, target_dir or fresh_dir(spark, "star"), delivery)


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_quality_report(read_feed_source(spark, feed_path(tables_dir)))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Set feed lines with an unreadable date aside and load all others into a new star.

    Under ``target_dir`` (a fresh shared folder if none is given) the quarantined rows
    go to ``quarantined_lines.parquet`` with their reason, the star beside them.
    Returns the quarantined rows.
    """
    target = target_dir or fresh_dir(spark, "quarantine")
    loadable, quarantined = quality.split_bad_dates(read_feed_source(spark, feed_path(tables_dir)))
    quarantined.write.parquet(table_path(target, "quarantined_lines"))
    new_star(spark, type_feed(loadable), target, feed_path(tables_dir))
    return spark.read.parquet(table_path(target, "quarantined_lines"))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_history(typed_feed(spark, tables_dir))


def match_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.match_customers(read_feed_source(spark, feed_path(tables_dir)))


def customer_profile_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customer_profile_conflicts(read_feed_source(spark, feed_path(tables_dir)))


def delay_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.delay_flag_audit(read_table(spark, tables_dir, "fact_orders"))


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_star(spark, tables_dir)
    return quality.orphan_keys(s.facts, s.customers, s.products, s.suppliers)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the tables in the types they are stored in, so that out-of-range values are counted."""
    return quality.constraint_violations({name: read_stored(spark, tables_dir, name) for name in STAR_TABLES})


def load_feed_into_new_star(spark: SparkSession, feed: str, target_dir: str) -> DataFrame:
    """First load of the feed at ``feed``; one row per table with the rows written.

    Keys clash on a second run, which then fails with the star unchanged.
    """
    load_new_star(spark, read_typed_feed(spark, feed), target_dir, feed)
    return table_counts(spark, target_dir)


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of the feed in ``tables_dir`` into a new star in a fresh shared folder."""
    return load_feed_into_new_star(spark, feed_path(tables_dir), fresh_dir(spark, "initial_load"))


# Feed columns the CSV round trip returns.
ROUNDTRIP_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_customer_id",
    "customer_lname",
    "customer_city",
    "product_name",
    "order_region",
    "delivery_status",
    "order_date_dateorders",
    "sales",
    "received_at",
)


def feed_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed as the source delivers it (Latin-1 CSV with its own headers) and read it back typed.

    The CSV goes to a fresh folder under the shared folder; the rows read
    back equal the feed row for row, copies included.
    """
    target = fresh_dir(spark, "feed_csv")
    write_csv(spark.read.parquet(feed_path(tables_dir)), target, encoding=FEED_CSV_ENCODING)
    return read_feed_csv(spark, target).select(*ROUNDTRIP_COLUMNS)


def append_star_tables(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Append the star stored in ``tables_dir`` to the star tables in ``target_dir``.

    Targets are created empty with their declared schemas when absent
    (a fresh folder under the shared folder when none is given).  A key
    clash with stored rows fails the job before anything is written.
    """
    target = target_dir or fresh_dir(spark, "append_star")
    return append_star(spark, read_star(spark, tables_dir), target)


def incremental_star_load(spark: SparkSession, feed: str, star_dir: str) -> DataFrame:
    """Load the feed delivery at ``feed`` into the stored star in ``star_dir``.

    Known dimension members keep their keys, new ones are added, and each
    ``order_item_id`` is loaded once however often it is delivered or the
    job is rerun.  Returns the fact rows appended by this run.
    """
    return load_delivery(spark, read_typed_feed(spark, feed), star_dir, note=feed)



def lines_with_members(spark: SparkSession, star_dir: str) -> DataFrame:
    """Every line that feed deliveries loaded, by its source number, with the values its keys point to."""
    star = read_star(spark, star_dir)
    lines = delivered_facts(spark, star_dir, published_deliveries(spark, star_dir)).where(F.col(SOURCE_LINE).isNotNull())
    for dim, key in ((star.customers, "customer_id"), (star.products, "product_id"), (star.suppliers, "supplier_id")):
        lines = lines.join(dim, key, "left")
    values = [c for c in FACT_COLUMNS if c not in ("order_item_id", "customer_id", "product_id", "supplier_id")]
    return lines.select(SOURCE_LINE, *values, *CUSTOMER_NATURAL_KEY, *PRODUCT_NATURAL_KEY, *ROUTE)
