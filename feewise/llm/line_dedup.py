"""Removal of passages that repeat, by winnowing over line hashes.

Pasted passages rarely keep their line breaks, so a line here ends at a line
break or at punctuation.  A unit is a line, or a short line together with the
lines after it until there is enough to tell it from others.  In each window
of a few units, no longer than the shortest passage to delete, the one with
the smallest hash is a fingerprint.  Two places that share a long enough run
of lines therefore share a fingerprint, however the lines around them differ.

Each fingerprint leads to the first place in the corpus that has it, and to
the first ones that have it with the same line before it or after it, since a
common line often stands first where the rest of the passage does not.  From
there the match is extended both ways, line by line and then into the lines
that differ, and runs that are long enough are deleted from the later place.

Only built-in expressions are used.  A text costs a few numbers per line until
the end, and a fingerprint shared by very many documents costs a few rows each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feewise.session import checkpoint_dir

WINDOW = 3
LEAST_CHARS = 150
TELLING_CHARS = 20

# A line is kept as one number: its hash, and in the lowest bits its length (or the greatest that fits).
LENGTH_BITS = 12
LONGEST = 2**LENGTH_BITS - 1

# Possessive, so that a text without punctuation is read once.
LINE = r"[^\n.,;:!?]*+[\n.,;:!?]++\s*+|[^\n.,;:!?]++"
RUNS = "array<struct<first: int, until: int, chars: int>>"

# A character of a word, in scripts that put spaces between words.
IN_WORD = (
    r"[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"
)
TO_LAST_WORD = r"(?s)^.*[\p{L}\p{M}\p{N}]"


def lines(text: Column | str) -> Column:
    """The lines of a text; joined together they are the text. Null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LINE), F.lit(0))


def _packed(value: Column, length: Column) -> Column:
    """A hash and a length as one number; a short one is positive and so never precedes a long one."""
    code = value.bitwiseAND(F.lit(2**63 - 1 - LONGEST)).bitwiseOR(F.least(length, F.lit(LONGEST)).cast("bigint"))
    return F.when(length >= TELLING_CHARS, code.bitwiseOR(F.lit(-(2**63)))).otherwise(code)


def _line_code(line: Column) -> Column:
    """Hash and length of a line, white space at its end not hashed."""
    return _packed(F.xxhash64(F.btrim(line, F.lit(" \t\r\n"))), F.length(line))


def _hash(code: Column) -> Column:
    return F.shiftright(code, LENGTH_BITS)


def _length(code: Column) -> Column:
    return code.bitwiseAND(F.lit(LONGEST)).cast("int")


def _units() -> Column:
    """For each line, the code of the unit that begins there; positive if the text ends before it is long enough."""

    def joined(unit: Column, code: Column) -> Column:
        both = _packed(F.xxhash64(_hash(unit), _hash(code)), _length(unit) + _length(code))
        return F.when(unit < 0, unit).otherwise(both)

    def unit(code: Column, i: Column) -> Column:
        return F.when(code < 0, code).otherwise(F.aggregate(F.slice("codes", i + 2, TELLING_CHARS - 1), code, joined))

    return F.transform("codes", unit)


def _least_units(window: int, least_chars: int) -> Column:
    """For each line, the smallest unit of the window that begins there."""

    def least(unit: Column, i: Column) -> Column:
        found, before = [unit, F.lit(None).cast("bigint")], F.lit(0)
        for ahead in range(1, window):
            before = before + _length(F.get("codes", i + (ahead - 1)))
            other = F.get("units", i + ahead)
            found.append(F.when(before + _length(other) <= least_chars, other))
        return F.least(*found)

    return F.transform("units", least)


def _fingerprints(window: int) -> Column:
    """The positions of the units that are the smallest of a window."""

    def is_least(i: Column) -> Column:
        unit, found = F.get("units", i), F.lit(False)
        for back in range(window):
            found = found | F.coalesce(unit == F.get("least", i - back), F.lit(False))
        return (unit < 0) & found

    return F.filter(F.sequence(F.lit(0), F.size("units") - 1), is_least)


def _marks(coded: DataFrame, window: int, least_chars: int) -> DataFrame:
    """``doc_id``, ``at`` and ``unit`` of every fingerprint, and short hashes of the lines beside it.

    ``before`` is for the line before it, ``after`` for the one after it or,
    if its own line is short, the next but one.
    """

    def short(code: Column) -> Column:
        return F.when(code.isNotNull(), F.hash(_hash(code)))

    units = coded.withColumn("units", _units()).withColumn("least", _least_units(window, least_chars))
    units = units.select("doc_id", "codes", "units", F.explode(_fingerprints(window)).alias("at"))
    after = F.col("at") + F.when(F.get("codes", F.col("at")) < 0, 1).otherwise(2)
    before, after = short(F.get("codes", F.col("at") - 1)), short(F.get("codes", after))
    return units.select("doc_id", "at", _hash(F.get("units", F.col("at"))).alias("unit"), before.alias("before"), after.alias("after"))


def _first_places(marks: DataFrame) -> DataFrame:
    """``(later_id, first_id, shift)``: where each fingerprint stands first, alone and with the line before or after it.

    Where the line beside it is the same as in the first place of all, that
    place is the first with this line too.  So only the others are looked at again.
    """
    place = F.struct("doc_id", "at", "before", "after")
    firsts = marks.groupBy("unit").agg(F.min(place).alias("origin"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    later = marks.join(firsts, "unit").filter("struct(doc_id, at) > struct(origin.doc_id, origin.at)")
    others = [F.when(~F.col(c).eqNullSafe(F.col(f"origin.{c}")) & F.col(c).isNotNull(), F.xxhash64("unit", c, F.lit(i))) for i, c in enumerate(("before", "after"))]
    shift = (F.col("at") - F.col("origin.at")).alias("shift")
    later = later.select("doc_id", "at", F.col("origin.doc_id").alias("first_id"), shift, F.array_compact(F.array(*others)).alias("keys"))
    later = later.checkpoint()

    beside = later.select(F.struct("doc_id", "at").alias("place"), F.explode("keys").alias("key"))
    # Few marks are left here, so one shuffle and a running first place do; rows stream through whatever a key's number.
    first = F.first("place").over(Window.partitionBy("key").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    again = beside.withColumn("origin", first).filter("place > origin")
    again = again.select("place.doc_id", F.col("origin.doc_id").alias("first_id"), F.col("place.at") - F.col("origin.at"))
    return later.select(F.col("doc_id").alias("later_id"), "first_id", "shift").union(again)


def _equal_runs(shift: Column, least_chars: int) -> Column:
    """The runs of equal lines of a text and a first place ``shift`` lines before it.

    Runs are left out if they cannot reach ``least_chars`` even with the whole of the lines beside them.
    """
    low = F.greatest(shift, F.lit(0))
    high = F.least(F.size("codes"), F.size("first_codes") + shift)

    def pair(i: Column) -> tuple[Column, Column]:
        return F.get("codes", i), F.get("first_codes", i - shift)

    def is_equal(i: Column) -> Column:
        own, other = pair(i)
        return _hash(own) == _hash(other)

    def step(done: Column, i: Column) -> Column:
        goes_on, length = i == done["until"], _length(F.get("codes", i))
        run = F.array(F.struct(done["first"].alias("first"), done["until"].alias("until"), done["chars"].alias("chars")))
        return F.struct(
            F.when(goes_on, done["first"]).otherwise(i).alias("first"),
            (i + 1).alias("until"),
            F.when(goes_on, done["chars"] + length).otherwise(length).alias("chars"),
            F.when(goes_on, done["runs"]).otherwise(F.concat(done["runs"], run)).alias("runs"),
        )

    def ended(done: Column) -> Column:
        return F.concat(done["runs"], F.array(F.struct(done["first"].alias("first"), done["until"].alias("until"), done["chars"].alias("chars"))))

    def beside(i: Column) -> Column:
        own, other = pair(i)
        return F.when((i >= low) & (i < high), F.least(_length(own), _length(other))).otherwise(0)

    nothing = F.lit(-1).alias("first"), F.lit(-1).alias("until"), F.lit(0).alias("chars"), F.array().cast(RUNS).alias("runs")
    equal = F.filter(F.when(high > low, F.sequence(low, high - 1)).otherwise(F.array().cast("array<int>")), is_equal)
    runs = F.aggregate(equal, F.struct(*nothing), step, ended)
    return F.filter(runs, lambda r: (r["chars"] > 0) & (beside(r["first"] - 1) + r["chars"] + beside(r["until"]) >= least_chars))


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """The result for a value that is computed once, however often the result uses it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def _common_chars(a: Column, b: Column) -> Column:
    """The number of characters that two strings begin with alike, by halving steps."""

    def counted(both: Column) -> Column:
        def longer(n: Column, step: Column) -> Column:
            more = n + step
            alike = F.substring(both["a"], n + 1, step) == F.substring(both["b"], n + 1, step)
            return F.when((more <= both["most"]) & alike, more).otherwise(n)

        return F.aggregate(F.array(*[F.lit(2**k) for k in range(29, -1, -1)]), F.lit(0), longer)

    both = F.struct(a.alias("a"), b.alias("b"), F.least(F.length(a), F.length(b)).alias("most"))
    return F.when(F.left(a, F.lit(1)) == F.left(b, F.lit(1)), _with(both, counted)).otherwise(0)


def _whole_words(text: Column, n: Column, spaces: str) -> Column:
    """How many of the first ``n`` characters make up whole words; ``spaces`` is the pattern of what goes with the last one."""

    def counted(text: Column) -> Column:
        cut_short = F.substring(text, n + 1, F.lit(1)).rlike(IN_WORD)
        words = F.when(cut_short, F.regexp_replace(F.left(text, n), F.lit(IN_WORD + r"++\z"), F.lit(""))).otherwise(F.left(text, n))
        return F.length(F.regexp_extract(words, TO_LAST_WORD + spaces, 0))

    return F.when(n > 0, _with(text, counted)).otherwise(0)


def repeated_runs(docs: DataFrame, least_chars: int = LEAST_CHARS, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``cuts``: the runs of lines ``[first, until)`` that stand earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same
    one.  Each run has its length in ``chars`` and, in ``before`` and
    ``after``, the lines beside the first place, with which it may go on; with
    them it can have ``least_chars`` characters or more.  Documents without such
    runs have no row.  ``least_chars`` can be ``LONGEST`` at most.
    """
    if not TELLING_CHARS <= least_chars <= LONGEST:
        raise ValueError(f"least_chars can be from {TELLING_CHARS} to {LONGEST}")
    checkpoint_dir(docs.sparkSession)
    coded = docs.select("doc_id", F.transform(lines("text"), _line_code).alias("codes"))
    coded = coded.filter("doc_id is not null and size(codes) > 0").checkpoint()

    pairs = _first_places(_marks(coded, window, least_chars)).groupBy("later_id", "first_id").agg(F.collect_set("shift").alias("shifts"))

    # Both joins take the codes as they are, so Spark shuffles them once for the two.
    runs = pairs.join(coded.alias("first"), F.col("first_id") == F.col("first.doc_id"))
    runs = runs.select("later_id", "first_id", "shifts", F.col("first.codes").alias("first_codes"))
    runs = runs.join(coded, F.col("later_id") == F.col("doc_id"))

    def shifted(shift: Column) -> Column:
        return F.transform(_equal_runs(shift, least_chars), lambda r: F.struct(r["first"], r["until"], r["chars"], shift.alias("shift")))

    runs = runs.select("later_id", "first_id", F.flatten(F.transform("shifts", shifted)).alias("runs"))
    runs = runs.checkpoint().filter("size(runs) > 0")  # after it is stored, so that the runs are found once

    # Joined as in drop_repeated_passages, so that one shuffle of the texts can serve both.
    texts = runs.join(docs.select("doc_id", "text"), F.col("first_id").eqNullSafe(F.col("doc_id")))

    def with_lines_beside(own: Column) -> Column:
        def cut(r: Column) -> Column:
            before, after = F.get(own, r["first"] - 1 - r["shift"]), F.get(own, r["until"] - r["shift"])
            return F.struct(r["first"], r["until"], r["chars"], before.alias("before"), after.alias("after"))

        return F.transform("runs", cut)

    cuts = texts.select(F.col("later_id").alias("doc_id"), _with(lines("text"), with_lines_beside).alias("cuts"))
    return cuts.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("cuts"))).alias("cuts"))


def _extended(own: Column, least_chars: int) -> Column:
    """The cuts that are long enough, with the characters to delete from the text's ``own`` lines before and after them."""

    def counted(cut: Column) -> Column:
        before, after = F.reverse(F.get(own, cut["first"] - 1)), F.get(own, cut["until"])
        return F.struct(
            cut["first"].alias("first"),
            cut["until"].alias("until"),
            cut["chars"].alias("chars"),
            _common_chars(before, F.reverse(cut["before"])).alias("before"),
            _common_chars(after, cut["after"]).alias("after"),
        )

    def in_words(cut: Column) -> Column:
        before, after = F.reverse(F.get(own, cut["first"] - 1)), F.get(own, cut["until"])
        return F.struct(
            cut["first"].alias("first"),
            cut["until"].alias("until"),
            _whole_words(before, cut["before"], "").alias("before"),
            _whole_words(after, cut["after"], r"\s*+").alias("after"),
        )

    long_enough = F.filter(F.transform("__cuts", counted), lambda c: c["before"] + c["chars"] + c["after"] >= least_chars)
    return F.transform(long_enough, in_words)


def _without(own: Column, cuts: Column) -> Column:
    """The text made up of ``own`` lines, less the cuts."""

    def rest(line: Column, i: Column) -> Column:
        near = F.filter(cuts, lambda c: (i >= c["first"] - 1) & (i <= c["until"]))

        def left(near: Column) -> Column:
            inside = F.exists(near, lambda c: (i >= c["first"]) & (i < c["until"]))
            start = F.coalesce(F.array_max(F.transform(near, lambda c: F.when(c["until"] == i, c["after"]))), F.lit(0))
            end = F.coalesce(F.array_max(F.transform(near, lambda c: F.when(c["first"] == i + 1, c["before"]))), F.lit(0))
            part = F.substring(line, start + 1, F.greatest(F.length(line) - start - end, F.lit(0)))
            return F.when(F.size(near) == 0, line).when(inside, "").otherwise(part)

        return _with(near, left)

    return F.array_join(F.transform(own, rest), "")


def drop_repeated_passages(docs: DataFrame, least_chars: int = LEAST_CHARS, window: int = WINDOW) -> DataFrame:
    """All documents, with their columns, ``text`` without the passages that stand earlier in the corpus.

    A passage has ``least_chars`` characters or more and holds at least one
    whole line; where it begins or ends inside a line, its whole words there go
    too.  The first place keeps it.  Texts without such passages stay as they
    are, null ones included; a text that is a copy throughout becomes empty.
    """
    cuts = repeated_runs(docs, least_chars, window).select(F.col("doc_id").alias("__cut_id"), F.col("cuts").alias("__cuts"))

    rest = _with(lines("text"), lambda own: _with(_extended(own, least_chars), lambda found: _without(own, found)))
    text = F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(rest)
    joined = docs.join(cuts, F.col("doc_id").eqNullSafe(F.col("__cut_id")), "left")
    return joined.withColumn("text", text).select(docs.columns)
