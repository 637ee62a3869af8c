"""Write web pages to WARC archives and read them back by verified record boundaries.

Records are written by Spark's text sink, so an archive lies wherever Spark can
write. A payload that was stored before becomes a revisit record that refers to
the page that has it.

Reading splits an archive at every line that looks like the start of a record;
Spark deals archives, and parts of those that are not compressed, to many tasks. A page may itself contain such a line, so
each piece is only a candidate: from its length field follows where the next
record must start. Records are the candidates that are reached from the start of
the file along these offsets, found by pointer jumping: in each round, what is
reached after n steps leads to what is reached after n more. Pieces
that are not reached are put back into the payload they were cut from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.llm.tables import new_folder, written

START = "WARC/1.1\r\n"
PAGE = "urn:page:"
#: Payloads with fewer bytes are stored each time.
LEAST_SHARED = 0
#: Most records in an archive. One task reads a compressed archive, so that this bounds its work.
ARCHIVE_RECORDS = 10_000


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base 32: 160 bits are four times 40 bits, or eight digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, least_shared: int = LEAST_SHARED) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to new archives in ``folder``.

    Archives are compressed with gzip. Of the pages that share a payload of ``least_shared`` bytes or more, the one with the
    largest page_id has it and the others refer to it. A null page counts as
    empty. Control characters in a url are dropped, a null url is left out. Rows
    without page_id are written with an empty id; repeated rows are all written.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id"), F.regexp_replace(F.col("url"), r"[\x00-\x20\x7F]", "").alias("url"), body.alias("body"))
    digest = base32_sha1(F.col("body").cast("binary"))
    holders = written(rows.groupBy(digest.alias("digest")).agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
                      .filter("n > 1").drop("n"), "payload-holders")
    shared = (F.octet_length("body") >= least_shared) & (F.col("page_id") < F.col("holder"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit(START), line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{PAGE}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Target-URI", F.col("url")), line("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(F.col("revisit"), F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit(f"<{PAGE}"), F.col("holder"), F.lit(">"))))).otherwise(""),
        line("Content-Length", F.when(F.col("revisit"), 0).otherwise(F.octet_length("body"))),
        F.lit("\r\n"), F.when(F.col("revisit"), "").otherwise(F.col("body")), F.lit("\r\n"))
    (rows.withColumn("digest", digest).join(holders, "digest", "left").withColumn("revisit", F.coalesce(shared, F.lit(False)))
     .select(record.alias("value")).write.option("compression", "gzip").option("maxRecordsPerFile", ARCHIVE_RECORDS)
     .option("lineSep", "\r\n").text(folder))  # a record ends in two line ends


def _reached(heads: DataFrame, steps: DataFrame) -> DataFrame:
    """Which of ``heads`` (``file``, ``at``) are reached from the start of each file along ``steps`` (``file``, ``at``, ``next``)."""
    jumps, reached, turn = steps, heads.filter("at = 0"), 0
    while not jumps.isEmpty():
        further = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = written(reached.union(further.join(heads, ["file", "at"], "left_semi")), f"reached-{turn}")
        onward = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("onward"))
        jumps = written(jumps.join(onward, ["file", "next"]).select("file", "at", F.col("onward").alias("next")), f"jumps-{turn}")
        turn += 1
    return reached


def _verified(pieces: DataFrame) -> DataFrame:
    """Add ``at``, the offset of each piece's start mark, ``next``, where its record
    ends, and ``real``, whether the chain of records from the start of the file reaches it."""
    mark = len(START)
    sizes = pieces.groupBy("file", "block").agg(F.sum(F.col("size") + mark).alias("bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("file", "block").orderBy("nr")
    base = sizes.select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    placed = (pieces.select("file", "block", "nr", "size", "span").join(base, ["file", "block"])
              .withColumn("at", F.col("base") - mark + F.coalesce(
                  F.sum(F.col("size") + mark).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("next", F.col("at") + F.col("span"))
              .withColumn("follows", F.coalesce(F.lag("next").over(inside) == F.col("at"), F.lit(False)))
              .withColumn("leaps", F.coalesce(F.lead("at").over(inside) != F.col("next"), F.lit(True))))
    placed = written(placed.filter("at >= 0").drop("base"), "candidates")
    # Candidates that follow one another form runs, so that the chain has few steps.
    targets = placed.filter("leaps").select("file", F.col("next").alias("at"), F.lit(True).alias("target")).distinct()
    head = ~F.col("follows") | F.col("target").isNotNull()
    runs = written(placed.join(targets, ["file", "at"], "left").withColumn("head", F.max(F.when(head, F.col("at"))).over(
        Window.partitionBy("file", "block").orderBy("nr"))).drop("target", "follows", "leaps"), "runs")
    # A record without a length leads nowhere, but those of its run before it count.
    steps = written(runs.groupBy("file", F.col("head").alias("at")).agg(F.max_by("next", F.when(F.col("next").isNotNull(), F.col("at"))).alias("next")),
                    "steps")
    real = _reached(steps.select("file", "at"), steps.filter("next > at")).distinct().select("file", F.col("at").alias("head"), F.lit(True).alias("real"))
    return runs.join(real, ["file", "head"], "left").select(
        "file", "block", "nr", "at", "next", "size", (F.col("real").isNotNull() & F.col("span").isNotNull()).alias("real"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records in a folder of archives: ``file``, ``header`` and ``payload`` (binary).

    A folder without records gives no rows. What follows a record whose length is wrong is not reached.
    """
    text = F.col("value")
    header = F.substring_index(text, "\r\n\r\n", 1)
    length = F.regexp_extract(header, r"(?i)(?:^|\r\n)Content-Length:[ \t]*([0-9]{1,18})[ \t]*(?:\r\n|$)", 1).try_cast("long")
    pieces = written(
        spark.read.option("lineSep", START).text(folder).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("nr"), F.octet_length(text).cast("long").alias("size"),
            (F.octet_length(header) + length + len(START) + 8).alias("span"), text.cast("binary").alias("piece")), "pieces")
    places = written(_verified(pieces), "places")
    whole = F.col("at") + F.col("size") + len(START) >= F.col("next")
    cut = places.filter(~F.col("real") | ~whole)  # records that hold a start mark, and what it cut off
    owner = F.max(F.when(F.col("real"), F.col("at"))).over(Window.partitionBy("file").orderBy("at"))
    key = ["file", "block", "nr"]
    part = F.struct("at", F.hex("piece").alias("hex"))
    mended = (cut.withColumn("owner", owner).filter("owner is not null").join(pieces.select(*key, "piece"), key)
              .groupBy("file", "owner").agg(F.array_sort(F.collect_list(part)).alias("parts"))  # of one record
              .select("file", F.unhex(F.array_join(F.col("parts.hex"), START.encode().hex().upper())).alias("piece")))
    # Few pieces are no record of their own, so that the others need not be shuffled.
    other = written(cut.select(*key), "other-pieces")
    plain = pieces.filter("block > 0 or size > 0").join(other, key, "left_anti").select("file", "piece")
    head = F.substring_index(F.col("piece").cast("string"), "\r\n\r\n", 1)
    size = F.regexp_extract("header", r"(?i)(?:^|\r\n)Content-Length:[ \t]*([0-9]+)", 1).cast("int")
    return plain.union(mended).withColumn("header", head).select(
        "file", "header", F.substring(F.col("piece"), F.octet_length("header") + 5, size).alias("payload"))


def archived_pages(records: DataFrame) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of records
    that ``write_archives`` wrote. A revisit has size and digest of the payload it refers to."""
    field = lambda name, value: F.regexp_extract("header", rf"(?:^|\r\n){name}: {value}", 1)
    read = written(records.select(
        field("WARC-Record-ID", f"<{PAGE}(-?[0-9]*)>").try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"),
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Refers-To", f"<{PAGE}(-?[0-9]+)>").try_cast("long").alias("refers_to")), "records")
    held = read.filter("record_type = 'response' and page_id is not null").dropDuplicates(["page_id"]).select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("held_bytes"), F.col("payload_digest").alias("held_digest"))
    # Only revisits are looked up; the others have no key and would all meet in one task.
    revisits = read.filter("refers_to is not null").join(held, "refers_to", "left").select(
        "page_id", F.coalesce("held_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("held_digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to")
    return read.filter("refers_to is null").select(*revisits.columns).union(revisits)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared folder, read them back and report each page's record."""
    archives = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return archived_pages(read_archives(spark, archives))
