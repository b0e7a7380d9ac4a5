"""Reports on landed payloads: invalid responses, schema drift and metrics that the pipeline does not load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    exists,
    explode,
    expr,
    first,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_contains_key,
    regexp_replace,
    schema_of_variant,
    size,
    startswith,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from coinassay.functions.numbers import parse_number, percent
from coinassay.functions.times import ALL_DATES, DateRange, utc_date
from coinassay.operators.frames import with_pushdown_barrier, union_all
from coinassay.plans.bronze import get_latest_runs
from coinassay.session import run_in_parallel, materialize
from coinassay.sources.feeds import (
    CHANGE_FIELDS,
    FEEDS,
    GLOBAL,
    LISTING_ORDERS,
    MARKETS,
    TICKERS,
    Feed,
    ListingRequest,
)
from coinassay.sources.payloads import (
    read_payloads,
    get_rejected_payloads,
    validate_payloads,
    with_parsed_body,
)
from coinassay.storage.lake import Lake

# The objects in a market summary that map a currency or coin code to an amount.
GLOBAL_METRICS = ("total_market_cap", "total_volume", "market_cap_percentage")


class FaultyPayloads(RuntimeError):
    """Raised in strict mode when responses failed or cannot be parsed."""


def quarantine_payloads(
    lake: Lake, landing_dir: str, dates: DateRange = ALL_DATES, strict: bool = False
) -> dict[str, int]:
    """Quarantine invalid responses with their rejection reason and body, and return the count per feed.

    With ``strict``, raises ``FaultyPayloads`` after the write if any were found.
    """

    def quarantine_feed(feed: Feed) -> int:
        validated = validate_payloads(
            read_payloads(lake.spark, landing_dir, feed, dates), feed
        )
        return (
            lake.quarantine[feed.name]
            .replace(get_rejected_payloads(validated, feed))
            .rows
        )

    counts = run_in_parallel(
        lake.spark, *[partial(quarantine_feed, feed) for feed in FEEDS]
    )
    counts_by_feed = {feed.name: count for feed, count in zip(FEEDS, counts)}
    if strict and any(counts):
        raise FaultyPayloads(
            f"Faulty payloads per feed: {counts_by_feed}; see {lake.root}/quarantine"
        )
    return counts_by_feed


def build_quarantine_report(lake: Lake) -> DataFrame:
    """List the quarantined payloads, replacing each body with its length."""
    quarantined = union_all(table.read() for table in lake.quarantine.values())
    return quarantined.select(
        "feed",
        "payload_id",
        "run_at",
        "http_status",
        "reason",
        length("body").alias("body_chars"),
    )


def run_completeness(
    payloads: DataFrame, feed: Feed, watched: DataFrame | None = None
) -> DataFrame:
    """Report completeness per run of a paginated feed. A page succeeds if any attempt returned a valid array.

    ``missing_pages`` counts pages that never landed, based on the highest page seen in any run of that date.
    ``is_last_with_records`` flags the run that the bronze stage keeps for its date.
    """
    validated, _ = materialize(validate_payloads(payloads, feed).drop("body"))
    runs = (
        validated.groupBy("run_at", "page")
        .agg(
            F.count("*").alias("tries"),
            F.max(array_size(array_compact("elements"))).alias("records"),
        )
        .groupBy("run_at")
        .agg(
            F.count("*").alias("pages"),
            F.max("page").alias("last_page"),
            count_if(isnull("records")).alias("failed_pages"),
            F.sum(col("tries") - 1).alias("retries"),
            zeroifnull(F.sum("records")).alias("records"),
        )
    )
    date_window = Window.partitionBy(utc_date("run_at"))
    latest_runs = broadcast(
        get_latest_runs(validated, feed, watched).withColumn("kept", lit(True))
    )
    return runs.join(latest_runs, "run_at", "left").select(
        lit(feed.name).alias("feed"),
        "run_at",
        "pages",
        "failed_pages",
        greatest(F.max("last_page").over(date_window) - col("pages"), lit(0)).alias(
            "missing_pages"
        ),
        "retries",
        "records",
        isnotnull("kept").alias("is_last_with_records"),
        percent("records", F.max("records").over(date_window)).alias(
            "share_of_fullest_pct"
        ),
    )


def check_listing_pages(
    payloads: DataFrame, request: ListingRequest = ListingRequest()
) -> DataFrame:
    """Validate each usable listing page against the requested page size, sort order and change spans.

    Cleaning imputes missing changes as 0, so a span omitted by the feed would otherwise go undetected.
    """

    def extract_numbers(field: str) -> Column:
        raw_values = transform(
            "objects", lambda record: try_variant_get(record[field], "$", "string")
        )
        return array_compact(transform(raw_values, parse_number))

    def has_field(field: str) -> Column:
        return exists("objects", lambda record: map_contains_key(record, field))

    def is_out_of_order(value: Column, index: Column) -> Column:
        previous = get("ordered", index - 1)
        return value > previous if descending else value < previous

    order_field, descending = LISTING_ORDERS[request.order]
    parsed = with_parsed_body(payloads, "array<map<string, variant>>")
    pages = with_pushdown_barrier(
        parsed.select(
            "payload_id", "run_at", "page", array_compact("document").alias("objects")
        )
    )
    record_count = size("objects").cast("bigint")
    spans_present = [has_field(CHANGE_FIELDS[span]) for span in request.change_spans]
    usable_pages = pages.filter(isnotnull("objects")).withColumn(
        "ordered", extract_numbers(order_field)
    )
    return usable_pages.select(
        "payload_id",
        "run_at",
        "page",
        record_count.alias("records"),
        size(F.filter("ordered", is_out_of_order)).cast("bigint").alias("order_breaks"),
        *[
            (record_count - size(extract_numbers(field))).alias(f"missing_{span}")
            for span, field in CHANGE_FIELDS.items()
        ],
        (
            (record_count > 0) & array_contains(array(lit(True), *spans_present), False)
        ).alias("span_omitted"),
    ).withColumn(
        "conforms",
        expr(
            f"records <= {request.page_size:d} AND order_breaks = 0 AND NOT span_omitted"
        ),
    )


def _count_record_schemas(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Count records per date and inferred schema, keeping one ``example`` of each."""
    documents = with_parsed_body(payloads, "array<variant>")
    # Exploding an expression prevents Spark from inferring a filter that would parse every body again.
    records = documents.select(
        utc_date("run_at").alias("date"), explode(concat("document")).alias("record")
    )
    # Normalize numeric types so that differences in inferred precision do not count as different schemas.
    record_schema = regexp_replace(
        schema_of_variant("record"),
        r"(?<=: |<)(DECIMAL\(\d+,\d+\)|BIGINT)(?=[,>])",
        "DOUBLE",
    )
    return (
        records.groupBy("date", record_schema.alias("shape"))
        .agg(F.count("*").alias("records"), first("record").alias("example"))
        .withColumn("feed", lit(feed.name))
    )


def profile_fields(payloads: dict[Feed, DataFrame]) -> DataFrame:
    """Count records per feed, date, field path and JSON type, and flag newly seen fields and types.

    Records with the same schema have the same fields, so a single pass deduplicates them by schema
    and only one example of each is flattened, level by level.
    """
    schemas = union_all(
        _count_record_schemas(df, feed) for feed, df in payloads.items()
    )
    schema_keys = ["feed", "date", "shape", "records"]
    objects = schemas.select(
        *schema_keys,
        lit(None).cast("string").alias("field_path"),
        col("example").alias("value"),
    )
    json_type = (
        when(startswith("kind", lit("OBJECT")), "object")
        .when(startswith("kind", lit("ARRAY")), "array")
        .when(col("kind").isin("STRING", "BOOLEAN"), lower("kind"))
        .when(coalesce("kind", lit("VOID")) == "VOID", "null")
        .otherwise("number")
    )
    is_object = col("json_type") == "object"
    leaves_by_level = []
    while True:
        members = explode(try_variant_get("value", "$", "map<string, variant>")).alias(
            "key", "member"
        )
        fields = objects.select(*schema_keys, "field_path", members).select(
            *schema_keys,
            concat_ws(".", "field_path", "key").alias("field_path"),
            col("member").alias("value"),
            schema_of_variant("member").alias("kind"),
        )
        fields, metrics = materialize(
            fields.withColumn("json_type", json_type), nested=count_if(is_object)
        )
        leaves_by_level.append(fields.filter(~is_object).drop("value", "kind"))
        if not metrics["nested"]:
            break
        objects = fields.filter(is_object)

    # A dotted key and a nested key can produce the same path; deduplicate so a record with both counts once.
    grouped_fields = (
        union_all(leaves_by_level)
        .distinct()
        .groupBy("feed", "date", "field_path", "json_type")
    )
    first_date = F.min("date").over(
        Window.partitionBy("feed", "field_path", "json_type")
    )
    return grouped_fields.agg(F.sum("records").alias("records")).withColumn(
        "is_new", col("date") == first_date
    )


def explode_global_metrics(payloads: DataFrame) -> DataFrame:
    """Explode each market summary into one row per metric and code, without assuming a fixed set of codes."""
    metrics_ddl = ", ".join(
        f"{metric}: map<string, string>" for metric in GLOBAL_METRICS
    )
    amounts_by_metric = create_map(
        *[
            part
            for name in GLOBAL_METRICS
            for part in (lit(name), f"document.data.{name}")
        ]
    )
    return (
        with_parsed_body(payloads, f"struct<data: struct<{metrics_ddl}>>")
        .select(
            "payload_id",
            "run_at",
            explode(amounts_by_metric).alias("metric", "amounts"),
        )
        .select(
            "payload_id", "metric", "run_at", explode("amounts").alias("code", "amount")
        )
        .select(
            "payload_id",
            "metric",
            "code",
            "run_at",
            parse_number("amount").alias("amount"),
        )
    )


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed or unparseable responses and list them with their rejection reasons."""
    lake = Lake.scratch(spark)
    quarantine_payloads(lake, data_dir)
    return build_quarantine_report(lake)


def feed_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each run of the two paginated feeds.

    Only the last non-empty run is kept per date, so a rerun with missing pages silently replaces a complete one.
    """
    tasks = [
        partial(run_completeness, read_payloads(spark, data_dir, feed), feed)
        for feed in (MARKETS, TICKERS)
    ]
    return union_all(run_in_parallel(spark, *tasks))


def listing_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed listing page against the requested page size, sort order and three change spans."""
    return check_listing_pages(read_payloads(spark, data_dir, MARKETS))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's fields and JSON types in the market and ticker feeds, flagging new ones."""
    return profile_fields(
        {feed: read_payloads(spark, data_dir, feed) for feed in (MARKETS, TICKERS)}
    )


def global_raw_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all currency totals and dominance percentages from the raw market summary JSON."""
    return explode_global_metrics(read_payloads(spark, data_dir, GLOBAL))
