"""Groups of near-duplicate texts, from bottom-k sketches and exact checks.

Every text is the set of its five-word shingles, hashed by one function; the
least hashes of a set are its sketch. Two texts are linked if their full sets have a
Jaccard similarity of 0.85 or more (or another threshold that the caller gives), and groups are the connected components.

1. Texts with the same set form a class; one stands for all.
2. Inverted lists over the values of the sketches give candidates. Linked sketches share
   many of their values, so a text enters only the lists of its rarest
   values, enough that one of them must be shared. A passage that thousands of
   texts quote is in none of their rarest values and makes no candidates.
3. Texts in long lists are listed anew by the rarest values of their full sets,
   which leaves out all that differ in more than a link allows. Lists that are
   long even so hold versions of one text. Each version is compared with the most typical one, and
   those that are linked with it form a group. Any other link has a text outside of the group, and then both must
   share many of their differences from the typical text. So these are listed by their rarest differences, which few versions have.
4. Lists are worked off in rounds. In each, some members of a long list lead and
   are compared with all others; texts that are already in one component need no
   comparison any more, so thousands of near copies cost a few rounds of stars
   and not all their pairs. Rounds end when no list holds an uncompared pair
   from different components.
5. Candidates whose sizes and union sketches allow a link are compared on their
   full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.shingles import shingle_sets
from arrears.llm.tables import uniform, with_text_columns, written
from arrears.operators.components import connected_components

#: Percent of the union that two linked sets share, unless the caller gives another.
LINKED = 85
#: Values of a sketch.
SKETCH = 48
#: How often the sketches of two linked texts may share fewer values than the index
#: relies on, and the sketch of their union fewer than the estimate asks for.
MISSED_BY_INDEX, MISSED_BY_ESTIMATE = 1e-8, 1e-6
#: Longest list in which all members are compared at once, and number of members
#: that lead in a longer one in the first round; each later round has twice as many.
LEADERS = 128


def _least_shared(linked: int, missed: float) -> int:
    """The most values that two full sketches share in all but ``missed`` of the pairs with a similarity of ``linked`` percent."""
    share, least, fewer = linked / 100, 0, 0.0
    while least < SKETCH:
        fewer += comb(SKETCH, least) * share ** least * (1 - share) ** (SKETCH - least)
        if fewer > missed:
            break
        least += 1
    return least


def _sketches(texts: list[str]) -> dict[str, list]:
    sets = shingle_sets(texts)
    return {"n_shingles": [len(s) for s in sets], "sketch": [s[:SKETCH] for s in sets],
            "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]}


def _indexed(sets: DataFrame, length: Column) -> DataFrame:
    """``id``, ``n`` and ``keys`` of ``sets`` (``id``, ``n``, ``values``): of the ``length``
    rarest values of a set, those that other sets share; sets without any are left out."""
    listed = sets.select("id", F.explode("values").alias("value"))
    shared = listed.groupBy("value").agg(F.count("*").alias("lists")).filter("lists > 1")
    rarest = (listed.join(shared, "value").groupBy("id")
              .agg(F.array_sort(F.collect_list(F.struct("lists", "value"))).alias("rarest")))  # no more than the set has
    # Values that no other set has come first.
    return (sets.select("id", "n", F.size("values").alias("size"), length.cast("int").alias("length")).join(rarest, "id")
            .withColumn("length", F.col("length") - F.col("size") + F.size("rarest")).filter("length > 0")
            .select("id", "n", F.slice("rarest", F.lit(1), F.col("length"))["value"].alias("keys")))


def _long_lists(index: DataFrame) -> DataFrame:
    """``id`` and ``key`` of the members of lists with more than ``LEADERS`` of them."""
    lists = index.select("id", F.explode("keys").alias("key"))
    return lists.join(lists.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > LEADERS).select("key"), "key")


def _apart(index: DataFrame, sets: DataFrame, linked: int) -> tuple[DataFrame, DataFrame | None]:
    """Replace long lists by those of the differences from a typical member: the index, and links with these members.

    Let d(x) be the number of values in which x differs from the typical text, and o the number of differences that x
    and y share. Then x and y differ in d(x) + d(y) - 2 o values, and a link allows a share ``most`` of the sum of both sizes. One of the two has no link with
    the typical text, and the least d of such texts is known; so follows the least o of every link, and a set must be
    listed by so many of its rarest differences that one of any o is among them.
    """
    crowds = written(_long_lists(index), "crowds")
    if crowds.isEmpty():
        return index, None
    sets = sets.join(crowds.select("id").distinct(), "id", "left_semi")
    each = sets.select("id", F.explode("values").alias("value"))
    typical = (each.join(each.groupBy("value").agg(F.log(F.count("*")).alias("known")), "value")
               .groupBy("id").agg(F.avg("known").alias("typical")))
    centres = crowds.join(typical, "id").groupBy("key").agg(F.max_by("id", F.struct("typical", "id")).alias("centre"))
    pairs = written(crowds.join(centres, "key").filter("id != centre").select("id", "centre").distinct(), "typical-texts")
    other = sets.select(F.col("id").alias("centre"), F.col("n").alias("centre_n"), F.col("values").alias("centre_values"))
    apart = F.concat(F.array_except("values", "centre_values"), F.array_except("centre_values", "values"))
    differ = pairs.join(sets, "id").join(other, "centre").withColumn("apart", apart).withColumn("d", F.size("apart"))
    near = 100 * (F.col("n") + F.col("centre_n") - F.col("d")) >= linked * (F.col("n") + F.col("centre_n") + F.col("d"))
    differ = written(differ.select("id", "centre", "n", "centre_n", "apart", "d", near.alias("near")), "differences")

    most = (100 - linked) / (100 + linked)
    d, n = F.col("d"), F.col("n")
    over = d - most * (n + F.col("centre_n"))  # above 0 for texts without a link
    with_far = (d - most * n + F.col("far_least")) / 2
    with_near = F.greatest((over + 1 - most) / 2, over / (1 + most))
    length = lambda shared: F.greatest(F.lit(0), d - F.greatest(F.lit(1), F.ceil(shared - 1e-6)) + 1).cast("int")
    parts = differ.select("id", "centre", F.explode("apart").alias("value"))
    rarest = (parts.join(parts.groupBy("centre", "value").agg(F.count("*").alias("lists")), ["centre", "value"])
              .groupBy("id", "centre").agg(F.array_sort(F.collect_list(F.struct("lists", "value"))).alias("rarest")))  # no more than both sets have
    least = differ.filter("not near").groupBy("centre").agg(F.min(d - most * n).alias("far_least"))  # none: all are linked
    rarest = written(differ.drop("apart").join(rarest, ["id", "centre"]).join(least, "centre"), "rare-differences")
    listed = lambda rows, shared, kind: (
        rows.select("id", "centre", F.explode(F.slice("rarest", F.lit(1), length(shared))).alias("of")).filter("of.lists > 1")
        .select("id", F.xxhash64("centre", "of.value", F.lit(kind)).alias("key")))
    # Two texts without a link to the typical one, or one of them and one with a link.
    far, close = rarest.filter("not near"), written(listed(rarest.filter("near"), with_far, "near"), "near-lists")
    more = (listed(far, with_far, "far").union(listed(far, with_near, "near").join(close.select("key").distinct(), "key", "left_semi").select("id", "key"))  # far texts alone are in the lists above
            .union(close).groupBy("id").agg(F.collect_set("key").alias("more")))
    left = crowds.groupBy("id").agg(F.collect_set("key").alias("long"))
    none = F.array().cast("array<bigint>")
    keys = F.array_union(F.array_except("keys", F.coalesce("long", none)), F.coalesce("more", none))
    return (written(index.join(left, "id", "left").join(more, "id", "left").select("id", "n", keys.alias("keys"))
                    .filter(F.size("keys") > 0), "index"),
            differ.filter("near").select(F.col("id").alias("a"), F.col("centre").alias("b")))


def _index(classes: DataFrame, docs: DataFrame, linked: int) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """``id``, ``n`` and ``keys`` of all classes that could have a link, their texts (``id``, ``text``), and the links found on the way."""
    whole = F.col("n") - F.ceil(F.col("n") * linked / 100) + 1
    in_sketch = F.col("n") <= linked * SKETCH // 100  # then a linked set is in its sketch as a whole, too
    least = _least_shared(linked, MISSED_BY_INDEX)  # smaller sets are compared as a whole
    first = written(_indexed(classes.select("id", "n", F.col("sketch").alias("values")),
                             F.when(in_sketch, whole).otherwise(F.size("values") - least + 1)), "index")
    texts = written(docs.join(first.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                    .select(F.col("doc_id").alias("id"), "text"), "indexed-texts")
    crowded = written(_long_lists(first).groupBy("id").agg(F.collect_set("key").alias("long")), "long-lists")
    if crowded.isEmpty():
        return first, texts, None
    sets = written(with_text_columns(texts.join(crowded, "id", "left_semi"), "values array<long>", _full_sets)
                   .select("id", F.size("values").alias("n"), "values"), "full-sets")
    second = _indexed(sets, whole).select("id", F.col("keys").alias("more"))
    none = F.array().cast("array<bigint>")
    keys = F.array_union(F.array_except("keys", F.coalesce("long", none)), F.coalesce("more", none))
    second = written(first.join(crowded, "id", "left").join(second, "id", "left").select("id", "n", keys.alias("keys"))
                     .filter(F.size("keys") > 0), "index")
    third, links = _apart(second, sets, linked)
    return third, texts, links


def _leaders(open_: DataFrame, most: int, turn: int) -> DataFrame:
    """Mark who leads in this round, in all its lists: ``lead``.

    Of two members of a list from different components, one is not in the
    list's largest component. So it is enough that all those lead in the end.
    """
    lists = open_.select("id", "component", F.explode("keys").alias("key"))
    by_key = (lists.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
              .agg(F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("others"))
              .filter("others > 0"))
    others = (lists.join(by_key, "key").filter("component != main")
              .groupBy("id").agg(F.max("others").alias("others")))
    lead = uniform(turn, F.col("id")) * F.col("others") < most
    return open_.join(others, "id", "left").withColumn("lead", F.coalesce(lead, F.lit(False))).drop("others")


def _candidates(open_: DataFrame, linked: int) -> DataFrame:
    """Pairs ``a``, ``b`` of a leader and another member, each pair in the first list that both are in."""
    listed = open_.withColumn("key", F.explode("keys"))
    a, b = listed.filter("lead").alias("a"), listed.alias("b")
    sizes = F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * linked
    once = ~F.col("b.lead") | (F.col("a.id") < F.col("b.id"))
    first = F.array_min(F.array_intersect("a.keys", "b.keys")) == F.col("a.key")
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") != F.col("b.component"))
                   & sizes & once & first)
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))


def _similar(pairs: DataFrame, sketches: DataFrame, linked: int) -> DataFrame:
    """Pairs that the sketch of their union, the least values of both, leaves open."""
    side = lambda c: sketches.select(F.col("id").alias(c), F.col("sketch").alias(f"{c}_sketch"))
    union = F.slice(F.array_sort(F.array_union("a_sketch", "b_sketch")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("a_sketch", "b_sketch"), union))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(shared * SKETCH >= _least_shared(linked, MISSED_BY_ESTIMATE) * F.size(union)).select("a", "b"))


def _are_linked(linked: int) -> Callable[[Column, Column], Column]:
    """Whether the full shingle sets of two texts are similar enough."""
    def one(a: str, b: str) -> bool:
        x, y = shingle_sets([a, b])
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= linked * (len(x) + len(y) - both)

    def all_(a_text: pd.Series, b_text: pd.Series) -> pd.Series:
        return pd.Series([one(a, b) for a, b in zip(a_text, b_text)], dtype=bool)
    return F.pandas_udf(all_, "boolean")


def near_duplicates(docs: DataFrame, linked: int = LINKED) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the least doc_id of the group, and ``kept`` is true for
    that document alone. A text that is null or has no words is linked with
    nothing. Two texts are linked from a similarity of ``linked`` percent on. Rows with the same doc_id and text get the same answer; a row
    without doc_id is kept and has no component. More columns are left out.
    """
    are_linked = _are_linked(linked)
    docs = docs.select("doc_id", "text")
    rows = written(with_text_columns(docs, "n_shingles long, set_key binary, sketch array<long>", _start).drop("text"), "sketches")
    classes = written(rows.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key")
                      .agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("one"))
                      .select("set_key", F.col("one.doc_id").alias("id"), F.col("one.n_shingles").alias("n"), "one.sketch"),
                      "classes")
    indexed, texts, links = _index(classes, docs, linked)
    sketches = written(classes.join(indexed, "id", "left_semi").select("id", "sketch"), "indexed-sketches")
    side = lambda c: texts.select(F.col("id").alias(c), F.col("text").alias(f"{c}_text"))

    found = classes.select("set_key", F.col("id").alias("component"))
    open_, turn = indexed.withColumn("component", F.col("id")), 0
    if links is not None:
        merged = written(_merged(links), "merged")
        found, open_ = _renamed(found, merged), _renamed(open_, merged)
    while True:
        led = written(_leaders(open_, LEADERS << turn, turn), f"round-{turn}")
        if led.filter("lead").isEmpty():
            break
        pairs = written(_similar(_candidates(led, linked), sketches, linked), f"pairs-{turn}")
        links = pairs.join(side("a"), "a").join(side("b"), "b").filter(are_linked("a_text", "b_text")).select("a", "b")
        group = lambda c: led.select(F.col("id").alias(c), F.col("component").alias(f"{c}_group"))
        links = links.join(group("a"), "a").join(group("b"), "b").select(F.col("a_group").alias("a"), F.col("b_group").alias("b"))
        merged = written(_merged(written(links.distinct(), f"links-{turn}")), f"merged-{turn}")
        found, open_ = _renamed(found, merged), _renamed(led.filter("not lead").drop("lead"), merged)
        turn += 1
    found = written(found.select("set_key", F.col("component").alias("component_id")), "components")
    return (rows.drop("sketch").join(found, "set_key", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _start():
    return _sketches


def _full_sets():
    return lambda texts: {"values": shingle_sets(texts)}


def _merged(links: DataFrame) -> DataFrame:
    """``component``, an id in ``links``, and ``into``, the least id that is reachable from it."""
    edges = links.select(F.col("a").alias("node"), F.col("a").alias("key")).union(links.select("b", "a"))
    return connected_components(edges.select("node"), edges).select(F.col("node").alias("component"), F.col("component").alias("into"))


def _renamed(rows: DataFrame, merged: DataFrame) -> DataFrame:
    return (rows.join(merged, "component", "left").withColumn("component", F.coalesce("into", "component")).drop("into")
            .select(*rows.columns))


def drop_near_duplicates(docs: DataFrame, linked: int = LINKED) -> DataFrame:
    """The documents of which ``near_duplicates`` keeps one for each group.

    Rows that repeat a doc_id count as one document; rows without doc_id all stay.
    """
    keep = near_duplicates(docs, linked).filter("kept and doc_id is not null").select("doc_id")
    named = docs.filter("doc_id is not null").join(keep, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).union(docs.filter("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document and whether it stays."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
