"""An index of alert texts by pieces of three characters.

The index is a table of pieces with the alert, field and place that hold them.
A keyword is found by its own pieces, at the right distances from each other,
so a search reads a few pieces' rows and no alert text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.operators.ordering import top_rows
from shaftwatch.session import run_folder
from shaftwatch.sources.tables import load
from shaftwatch.streaming.runner import read_batches, write_batch

FIELDS = ("alert_no", "sensor_name", "location", "description", "rule_name")
#: Folders that the pieces are dealt to; a search opens only those of its own pieces.
BUCKETS = 64
PIECES = "piece string, alert_id long, alert_no string, field int, place int, batch_id long, bucket int"
_ADDED = "alert_id long, texts long, batch_id long"


def _bucket(piece: Column) -> Column:
    return F.pmod(F.xxhash64(piece), F.lit(BUCKETS)).cast("int")


def text_pieces(alerts: DataFrame) -> DataFrame:
    """piece, alert_id, alert_no, field and place (from 0) of every three characters in a row."""
    fields = F.explode(F.array(*[F.struct(F.lit(i).alias("field"), F.lower(f).alias("text"))
                                 for i, f in enumerate(FIELDS)])).alias("f")
    places = F.explode(F.sequence(F.lit(0), F.char_length("text") - 3)).alias("place")
    return (alerts.select("alert_id", "alert_no", fields).select("alert_id", "alert_no", "f.*")
            .where(F.char_length("text") >= 3).select("alert_id", "alert_no", "field", "text", places)
            .select("alert_id", "alert_no", "field", "place", F.substring("text", F.col("place") + 1, 3).alias("piece")))


def add_to_index(spark: SparkSession, alerts: DataFrame, index_dir: str, batch_id: int) -> None:
    """Add alerts as batch ``batch_id``, in order; a repeated batch replaces itself.

    Alerts whose texts an earlier batch has indexed add nothing, so only new
    texts are cut up.  Works as the sink of a stream, too.
    """
    alerts = alerts.select("alert_id", *FIELDS).withColumn("texts", F.xxhash64(*[F.struct(F.lit(f), f) for f in FIELDS]))
    known = read_batches(spark, index_dir, "added", _ADDED).where(F.col("batch_id") < batch_id)
    new = alerts.join(known.select("alert_id", "texts"), ["alert_id", "texts"], "left_anti").distinct().persist()
    # Rebalancing gives a bucket few files, and splits one that a very common piece makes large.
    rows = text_pieces(new).withColumn("bucket", _bucket(F.col("piece"))).hint("rebalance", "bucket")
    write_batch(rows.sortWithinPartitions("bucket", "piece"), index_dir, "pieces", batch_id, ["bucket"])
    write_batch(new.select("alert_id", "texts"), index_dir, "added", batch_id)
    new.unpersist()


def piece_counts(pieces: DataFrame) -> DataFrame:
    """Alerts that hold each piece, and the pairs of alert and field that do."""
    by_alert = pieces.groupBy("piece", "alert_id").agg(F.bit_or(F.expr("shiftleft(1, field)")).alias("fields"))
    return by_alert.groupBy("piece").agg(F.count("*").alias("alerts"),
                                         F.sum(F.bit_count("fields")).cast("long").alias("field_hits"))


def keyword_scores(spark: SparkSession, index_dir: str, keyword: str) -> DataFrame:
    """alert_id, alert_no and score (fields that hold ``keyword``, ignoring case) of the alerts found."""
    word = keyword.lower()
    if len(word) < 3:
        raise ValueError("the index answers keywords of three or more characters")
    # Every third piece and the last one cover the whole word.
    starts = sorted({*range(0, len(word) - 2, 3), len(word) - 3})
    wanted = spark.createDataFrame([(word[i:i + 3], i) for i in starts], "piece string, start int")
    asked = [word[i:i + 3] for i in starts]
    buckets = [r.b for r in wanted.select(_bucket(F.col("piece")).alias("b")).distinct().collect()]
    rows = (read_batches(spark, index_dir, "pieces", PIECES)
            .where(F.col("bucket").isin(buckets) & F.col("piece").isin(asked)).join(F.broadcast(wanted), "piece"))
    whole = (rows.groupBy("alert_id", "alert_no", "field", F.col("place") - F.col("start"))
             .agg(F.count_distinct("start").alias("parts")).where(F.col("parts") == len(starts)))
    return whole.groupBy("alert_id", "alert_no").agg(F.count_distinct("field").cast("int").alias("score"))


def indexed_search(spark: SparkSession, index_dir: str, alerts: DataFrame, keyword: str, page: int = 1,
                   size: int = 20) -> DataFrame:
    """A page of the alerts that hold ``keyword``, ranked as by a search through all texts."""
    rows = top_rows(keyword_scores(spark, index_dir, keyword), [F.desc("score"), F.asc("alert_no")], size,
                    skip=(page - 1) * size)
    return rows.join(alerts.select("alert_id", "level", "first_alert_time"), "alert_id").select(
        "position", "alert_no", "score", "level", "first_alert_time")


def alert_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the index over all alerts; how many alerts and fields hold each piece."""
    out = run_folder(spark, "alert_search_index")
    add_to_index(spark, load(spark, base_dir, "alerts", ["alert_id", *FIELDS]), out, 0)
    return piece_counts(read_batches(spark, out, "pieces", PIECES))


ALERT_SEARCH_INDEX_SQL = """
WITH f AS (
  SELECT alert_id, 1 AS field, lower(alert_no) AS t FROM alerts UNION ALL SELECT alert_id, 2, lower(sensor_name) FROM alerts
  UNION ALL SELECT alert_id, 3, lower(location) FROM alerts UNION ALL SELECT alert_id, 4, lower(description) FROM alerts
  UNION ALL SELECT alert_id, 5, lower(rule_name) FROM alerts
), p AS (
  SELECT DISTINCT alert_id, field, substring(t, i::INT, 3) AS piece
  FROM (SELECT *, unnest(range(1, length(t) - 1)) AS i FROM f)
)
SELECT piece, count(DISTINCT alert_id) AS alerts, count(*) AS field_hits FROM p GROUP BY piece
"""
