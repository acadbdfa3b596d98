"""The four text reports, republished together after every micro-batch.

One query keeps the state of all four. Its state store holds each distinct
(page, viewer), (user, agent) and (user, header) pair, and the number of events of
each user, so a batch yields only what it adds to the totals; these are
published as in :mod:`clicktrail.streaming.publish`.

The reports of a batch are written into folders of their own. Only when all four
are complete does a small table, ``current/batch_id=N``, name them: that is the
one step by which readers change from the old four reports to the new four.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.functions.agents import browser_engine
from clicktrail.operators.ranking import top_n_with_ties, top_one
from clicktrail.operators.transforms import language_preferences
from clicktrail.plans.reports import REPORTS, report_lines
from clicktrail.schema import VIDEO_EVENT_KEY
from clicktrail.sources.reports import read_reports, write_report
from clicktrail.streaming import publish

ACTIVE_USERS, TOP_VIDEOS, BROWSER, LANGUAGE = REPORTS
AMOUNT = "decimal(38,18)"


def _facts(clicks: DataFrame) -> DataFrame:
    """What each click says to each report: the report, the user, and what is counted once per user."""

    def fact(report: str, detail: Column) -> Column:
        return F.struct(F.lit(report).alias("report"), "username", detail.alias("detail"))

    facts = F.array(
        fact(ACTIVE_USERS, F.lit(None).cast("string")), fact(BROWSER, F.col("user_agent")), fact(LANGUAGE, F.col("language")),
        F.when(F.col("key") == VIDEO_EVENT_KEY, fact(TOP_VIDEOS, F.col("page_url"))),
    )
    return clicks.select(F.inline(F.filter(facts, lambda f: f.isNotNull())))


def running_facts(clicks: DataFrame) -> DataFrame:
    """Every distinct fact of a stream, how often it came, and the times of the first and latest batch that held it.

    The current time is fixed for a batch and kept in the checkpoint, so a
    replayed batch finds the same facts to be new. Facts are combined in each
    task before they are shuffled.
    """
    dated = _facts(clicks).withColumn("time", F.current_timestamp())
    return dated.groupBy("report", "username", "detail").agg(
        F.count(F.lit(1)).alias("n"), F.min("time").alias("first"), F.max("time").alias("latest")
    )


def added_totals(facts: DataFrame) -> DataFrame:
    """``report, name, amount``: the new count of each user in a batch, and what it adds for pages, engines and languages."""
    new = facts.where("first = latest")
    users = facts.where(F.col("report") == ACTIVE_USERS).select("report", F.col("username").alias("name"), F.col("n").cast(AMOUNT).alias("amount"))
    named = F.when(F.col("report") == BROWSER, browser_engine(F.col("detail"))).otherwise(F.col("detail"))
    counted = new.where(F.col("report").isin(TOP_VIDEOS, BROWSER)).groupBy("report", named.alias("name")).agg(
        F.count(F.lit(1)).cast(AMOUNT).alias("amount")
    )
    headers = language_preferences(new.where(F.col("report") == LANGUAGE), "detail")
    weights = headers.groupBy("report", F.col("lang").alias("name")).agg(F.sum("q").cast(AMOUNT).alias("amount"))
    return users.unionByName(counted).unionByName(weights)


def merged_totals(before: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Users have their latest count, which is the largest; everything else is summed."""
    added = changes.drop(publish.BATCH_COLUMN)
    rows = added if before is None else before.unionByName(added)
    latest = F.when(F.col("report") == ACTIVE_USERS, F.max("amount")).otherwise(F.sum("amount"))
    return rows.groupBy("report", "name").agg(latest.cast(AMOUNT).alias("amount"))


def report_lines_of(totals: DataFrame, n: int) -> dict[str, DataFrame]:
    """The lines of the four reports, in order; line breaks inside names become spaces."""

    def of(report: str) -> DataFrame:
        return totals.where(F.col("report") == report)

    lists = {
        report: report_lines(top_n_with_ties(of(report).withColumn("amount", F.col("amount").cast("bigint")), "amount", n), "name", "amount")
        for report in (ACTIVE_USERS, TOP_VIDEOS)
    }
    winners = {report: report_lines(top_one(of(report), "name", "amount"), "name") for report in (BROWSER, LANGUAGE)}
    return {report: lines.select(F.translate("line", "\r\n", "  ").alias("line")) for report, lines in (lists | winners).items()}


def start_reports(
    clicks: DataFrame,
    out_dir: str,
    checkpoint: str,
    n: int = 10,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the four reports on a stream of clicks up to date in ``out_dir``; read them with :func:`read_current_reports`.

    A batch that is replayed after a failure replaces its own totals, and its
    reports unless they were published already.
    """

    def publish_reports(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        publish.add_batch(added_totals(batch), batch_id, out_dir, merged_totals)
        if batch_id in publish.finished_batches(spark, out_dir, "current"):
            return
        lines = report_lines_of(publish.read_state(spark, out_dir, merged_totals), n)
        folders = {report: f"{out_dir.rstrip('/')}/reports/{publish.BATCH_COLUMN}={batch_id}/{report}" for report in lines}
        with ThreadPoolExecutor(max_workers=len(lines)) as pool:
            list(pool.map(lambda report: write_report(lines[report], folders[report], "overwrite"), lines))
        named = spark.createDataFrame(list(folders.items()), "report string, folder string")
        publish.write_part(named, out_dir, "current", batch_id)

    writer = running_facts(clicks).writeStream.outputMode("update").foreachBatch(publish_reports).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_folders(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Folder of each of the newest complete reports; none before the first batch is published."""
    batches = publish.finished_batches(spark, out_dir, "current")
    return {r["report"]: r["folder"] for r in publish.read_parts(spark, out_dir, "current", batches[-1:]).collect()} if batches else {}


def read_current_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """``report, line_no, line`` of the newest complete reports, all four of the same batch."""
    folders = current_folders(spark, out_dir)
    if not folders:
        return spark.createDataFrame([], "report string, line_no int, line string")
    return read_reports(spark, list(folders.values()))
