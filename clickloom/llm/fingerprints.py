"""Document fingerprints: Merkle trees over paragraphs and sections.

A text is cut into short paragraphs, sixteen of them make a section, and the root covers all
sections. Equal roots mean equal texts. Two fingerprints with different roots are compared
branch by branch, which tells how much of the texts is the same and where they differ.

The printed form is ``root;section:paragraph,paragraph,...;section:...`` with all hashes in
hexadecimal. The root is whole, sections and paragraphs are cut to 32 bits.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A paragraph ends at a line end or after a clause, once it has 20 characters, or at 200 characters.
PARAGRAPH = r"(?s).{20,199}?[.!?,;:\n]|.{1,200}"
SECTION = 16


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text; a missing text counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    leaves = F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda part: F.sha2(part, 256))

    def tree(leaves: Column) -> Column:
        sections = F.transform(F.sequence(F.lit(0), F.floor((F.size(leaves) - 1) / SECTION).cast("int")),
                               lambda i: F.slice(leaves, i * SECTION + 1, SECTION))
        return F.transform(sections, lambda section: F.struct(
            F.sha2(F.array_join(section, ""), 256).alias("hash"),
            F.array_join(F.transform(section, lambda leaf: F.substring(leaf, 1, 8)), ",").alias("leaves")))

    def printed(sections: Column) -> Column:
        root = F.sha2(F.array_join(F.transform(sections, lambda s: s["hash"]), ""), 256)
        return F.concat(root, F.lit(";"), F.array_join(F.transform(
            sections, lambda s: F.concat(F.substring(s["hash"], 1, 8), F.lit(":"), s["leaves"])), ";"))

    return F.when(text == "", F.sha2(F.lit(""), 256)).otherwise(_let(leaves, lambda x: _let(tree(x), printed)))


def _sections(print_: Column) -> Column:
    """The sections of a fingerprint, in order; none for an empty text."""
    parts = F.split(print_, ";")
    return F.slice(parts, 2, F.size(parts))


def _hash(section: Column) -> Column:
    return F.substring(section, 1, 8)


def _differing(one: Column, other: Column) -> Column:
    """The (position, section) of ``one`` whose hash no section of ``other`` has."""
    placed = F.transform(one, lambda section, i: F.struct(i.alias("at"), section.alias("section")))
    return _let(F.array_except(F.transform(one, _hash), F.transform(other, _hash)),
                lambda new: F.filter(placed, lambda x: F.array_contains(new, _hash(x["section"]))))


def _size(sections: Column) -> Column:
    """The number of paragraphs of sections, each printed as ``hash:hash,hash,...``."""
    return F.aggregate(sections, F.lit(0), lambda n, section: n + F.floor(F.length(section) / 9).cast("int"))


def _leaves(sections: Column) -> Column:
    """The paragraph hashes of (position, section) pairs."""
    return F.flatten(F.transform(sections, lambda x: F.split(F.substring(x["section"], 10, 9 * SECTION), ",")))


def _descend(left: Column, right: Column, use) -> Column:
    """``use`` of the sections in which two fingerprints differ, and of all sections of both."""
    return _let(F.struct(_sections(left).alias("a"), _sections(right).alias("b")), lambda both: _let(
        F.struct(_differing(both["a"], both["b"]).alias("a"), _differing(both["b"], both["a"]).alias("b")),
        lambda apart: use(apart["a"], apart["b"], both["a"])))


def likeness(left: Column, right: Column) -> Column:
    """The share (0 to 1) of paragraphs that two fingerprints have in common; 1 for equal roots.

    Sections with equal hashes are the same throughout. Only the others are opened, and their
    distinct paragraphs compared.
    """
    def share(a: Column, b: Column, sections: Column) -> Column:
        same = _size(sections) - F.size(_leaves(a))
        return _let(F.struct(same.alias("same"), F.array_distinct(_leaves(a)).alias("a"), F.array_distinct(_leaves(b)).alias("b")), lambda x: (
            2 * (x["same"] + F.size(F.array_intersect(x["a"], x["b"]))) / (2 * x["same"] + F.size(x["a"]) + F.size(x["b"]))))

    return F.when(F.substring(left, 1, 64) == F.substring(right, 1, 64), 1.0).otherwise(_descend(left, right, share))


def changed_sections(old: Column, new: Column) -> Column:
    """The 0-based positions of the sections of ``new`` that ``old`` does not have."""
    return _let(F.struct(_sections(old).alias("old"), _sections(new).alias("new")),
                lambda x: F.transform(_differing(x["new"], x["old"]), lambda section: section["at"]))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """The 0-based positions of the paragraphs of ``new`` that ``old`` does not have, looked for in changed sections."""
    def places(a: Column, b: Column, _: Column) -> Column:
        placed = F.flatten(F.transform(b, lambda x: F.transform(
            F.split(F.substring(x["section"], 10, 9 * SECTION), ","),
            lambda leaf, i: F.struct(leaf.alias("leaf"), (x["at"] * SECTION + i).alias("at")))))
        return _let(F.array_except(_leaves(b), _leaves(a)), lambda new: F.transform(
            F.filter(placed, lambda x: F.array_contains(new, x["leaf"])), lambda x: x["at"]))

    return _descend(old, new, places)


def with_next(rows: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """``rows`` with ``value`` of the next row in descending order of a numeric ``key``.

    The last row is followed by the first. Rows without a key come last; rows of equal key are
    in the order of their values. Ranges of the key are ordered side by side, and the last row of
    each takes the first of the next from a table with one row per range.
    """
    parts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = rows.withColumn("_number", F.col(key).cast("double"))
    cuts = sorted(set(number.approxQuantile("_number", [i / parts for i in range(1, parts)], 0.1 / parts)))
    cuts = cuts if len(cuts) > 0 else [0.0]
    ranged = (Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="_number", outputCol="_range",
                         handleInvalid="keep")
              .transform(number)
              .withColumn("_range", F.when(F.col("_number").isNull(), -1).otherwise(F.col("_range")).cast("int")))
    order = [F.col(key).desc_nulls_last(), F.col(value)]
    inside = Window.partitionBy("_range").orderBy(*order)
    ordered = ranged.withColumn("_next", F.lead(F.struct(value)).over(inside))

    # One row for each range: few enough for a single ordered window.
    firsts = (ranged.groupBy("_range").agg(F.max(key).alias("_key"))
              .withColumn("_before", F.lag("_range").over(Window.orderBy(F.desc("_range"))))
              .withColumn("_before", F.coalesce("_before", F.min("_range").over(Window.partitionBy(F.lit(0))))))
    firsts = firsts.select(F.col("_range").alias("_of"), "_key", "_before")
    entry = (ranged.join(F.broadcast(firsts), (F.col("_range") == F.col("_of")) & F.col(key).eqNullSafe(F.col("_key")))
             .groupBy(F.col("_before").alias("_to")).agg(F.min(value).alias("_entry")))
    return (ordered.join(entry, F.col("_range") == F.col("_to"), "left")
            .withColumn(out, F.when(F.col("_next").isNotNull(), F.col("_next")[value]).otherwise(F.col("_entry")))
            .drop("_number", "_range", "_next", "_to", "_entry"))


def edit_report(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how alike they and their neighbours are.

    In the copy the last third of the text gives way to as many characters (or all) from the
    beginning of the next document in descending order of the key. ``edited_sections`` has the
    positions of the copy's sections that are new.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = with_next(rows, "key", "text", "next")
    size = F.length("text").cast("long")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size.cast("int") - third),
                      F.substring(F.col("next"), F.lit(1), third))
    prints = rows.select("key", size.alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
                         fingerprint("text").alias("fingerprint"), fingerprint(edited).alias("edited_fingerprint"),
                         fingerprint("next").alias("next"))
    return prints.select(F.col("key").alias(key), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                         likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
                         changed_sections(F.col("fingerprint"), F.col("edited_fingerprint")).alias("edited_sections"))
