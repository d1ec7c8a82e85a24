"""Exact deduplication with keyed streaming state.

The digest of each text runs through a streaming aggregation whose state lives
on disk (RocksDB) and never expires.  For every digest the state retains which
document stays, where its content lies, and how many documents shared it.
Documents whose digest was there already are then compared byte by byte with
the text that stays, so a digest collision cannot drop a document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.session import scratch_path

WHITE_SPACE = " \t\n\v\f\r"
RETAINED = "digest string, keep_id long, locator string, group_size long, batch long"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _best() -> Column:
    """What is retained of a group: the longest text, of these the smallest id; a null id comes last."""
    return F.max(F.struct("length", (-F.col("id")).alias("order"), "locator")).alias("best")


def retain(arrivals: DataFrame, folder: str) -> DataFrame:
    """Stream the rows of ``arrivals`` through the keyed state kept in ``folder``.

    ``arrivals``: a stream of ``id``, ``length``, ``locator``, ``digest``.
    Returns what the state holds afterwards: per digest the ``keep_id``, its
    ``locator`` and the ``group_size``.  Called again with the same folder, it
    resumes there and reads only what has arrived since, which may be nothing.
    """
    state = arrivals.groupBy("digest").agg(_best(), F.count("*").alias("group_size"))

    def publish(table: DataFrame, batch: int) -> None:
        table.select("digest", (-F.col("best.order")).alias("keep_id"), "best.locator", "group_size").write.mode("overwrite").parquet(f"{folder}/retained/batch={batch}")

    query = (
        state.writeStream.outputMode("complete").trigger(availableNow=True)
        .option("checkpointLocation", f"{folder}/state").foreachBatch(publish).start()
    )
    query.awaitTermination()
    return retained(arrivals.sparkSession, folder)


def retained(spark: SparkSession, folder: str) -> DataFrame:
    """What the state in ``folder`` held after its last batch."""
    batches = spark.read.schema(RETAINED).parquet(f"{folder}/retained")
    last = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == F.lit(last)).drop("batch")


def deduplicate(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    normalise: Callable[[Column], Column] = without_white_space, digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group the documents whose normalised texts are equal.

    One row per row of ``docs``: the id column, ``keep_id``, ``group_size``,
    ``kept`` and ``digest``.  Of equal texts the one with the most code points
    in its original form stays, then the smallest id; a null id stays only if
    it is alone.  Rows that repeat an id share its fate.  Null texts count as
    empty, and empty texts are equal.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "exact-dedup")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.length(F.coalesce(text_column, F.lit(""))).alias("length"), normalise(F.col(text_column)).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    texts.select("id", "length", F.input_file_name().alias("locator"), "digest").write.parquet(f"{folder}/arrivals")
    arrivals = spark.read.parquet(f"{folder}/arrivals")

    # A session of its own, so that the caller's settings stay as they are.
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # no disk is reserved for each small store
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    retain(session.readStream.schema(arrivals.schema).parquet(f"{folder}/arrivals"), folder)
    groups = retained(spark, folder)

    # Hits: the texts of all groups of several documents, written once.
    several = groups.where("group_size > 1").select("digest", "keep_id")
    texts.join(several, "digest").write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")
    # One text per digest, however many rows share the id that stays or have none.  Written
    # first, so that Spark can split the join where one digest has very many hits.
    staying = hits.where(F.col("id").eqNullSafe(F.col("keep_id")))
    staying.groupBy("digest").agg(F.min("text").alias("kept_text")).write.parquet(f"{folder}/staying")
    strangers = hits.join(spark.read.parquet(f"{folder}/staying"), "digest").where(F.col("text") != F.col("kept_text")).select("digest", "text", "id", "length")
    if not strangers.isEmpty():
        # Digest collisions: group these by digest and whole text.
        rows = hits.select("digest", "text", "id", "length", F.lit("").alias("locator"))
        exact = rows.groupBy("digest", "text").agg(_best(), F.count("*").alias("group_size"))
        exact = rows.select("digest", "text", "id").join(exact, ["digest", "text"]).select("id", "digest", (-F.col("best.order")).alias("keep_id"), "group_size")
        single = arrivals.join(groups.where("group_size = 1"), "digest").select("id", "digest", "keep_id", "group_size")
        assigned = single.unionByName(exact)
    else:
        assigned = arrivals.select("id", "digest").join(groups.select("digest", "keep_id", "group_size"), "digest")
    return assigned.select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each text that ``deduplicate`` tells apart.

    Rows are told apart by id and digest, so different texts may share an id or
    have none.  Of several rows with the id that stays, the longest text does.
    """
    # Dealt out by id and digest, as the copies of one text may be a large part of all rows.
    found = deduplicate(docs, id_column, text_column).repartition(id_column, "digest")
    rows = found.groupBy(F.col(id_column).alias("copy_id"), F.col("digest").alias("copy_digest")).agg(F.max("kept").alias("stays"), F.count("*").alias("rows"))
    several = rows.where("stays and rows > 1")
    digest = sha256(without_white_space(docs[text_column]))
    same = docs[id_column].eqNullSafe(F.col("copy_id")) & (digest == F.col("copy_digest"))
    single = docs.join(rows.where("not stays or rows > 1"), same, "left_anti")
    # One row of each of these, aggregated so that no task holds a whole group.
    tied = docs.join(several, same, "left_semi").select(F.struct("*").alias("row"), F.col(id_column).alias("id"), without_white_space(F.col(text_column)).alias("bare"), F.length(F.coalesce(text_column, F.lit(""))).alias("length"))
    return single.unionByName(tied.groupBy("id", "bare").agg(F.max_by("row", "length").alias("row")).select("row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of a folder are copies, and the document that stays for each."""
    found = deduplicate(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
