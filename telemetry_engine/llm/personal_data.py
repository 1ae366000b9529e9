"""Find personal data in texts: strict rules, and beyond them, boosted trees over loose candidates.

Strict rules find e-mail addresses, IP addresses, card and phone numbers that
pass their kind's check. They miss what is run together or written loosely, as
a phone number followed by an address. So generous patterns propose further,
also overlapping spans. Each is described by its format and its surroundings,
as one number, its form. Gradient-boosted trees learn from all candidates of
the corpus which forms the strict rules confirm. A kind's threshold lies above
every score at which too few candidates are confirmed. As there are few
forms, the trees run over the table of forms, never over the texts.

Everything is written with Spark's own functions, and texts are read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telemetry_engine.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
# Strict rules must confirm this share of a kind's candidates at each score above its threshold.
PRECISION = 0.9
TREES = 8
TREE_DEPTH = 3

_PLACE = "array<struct<kind:int,start:int,end:int>>"


@dataclass(frozen=True)
class Pattern:
    """What a kind looks like in a text; texts without a match of ``hint`` are passed over."""

    kind: str
    pattern: str
    hint: str


# Possessive repeats and look-behinds keep the time in proportion to the text; they don't change what is found.
_LOCAL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
_NUMBERS = r"[0-9][0-9\x20().\[\]-]{6}"
STRICT = (
    Pattern("email", _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _NUMBERS),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9])++", _NUMBERS),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _NUMBERS),
)
LOOSE = (
    Pattern(
        "email",
        _LOCAL + r"\x20?(?:@|\(at\)|\[at\]|\bat\b)\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\]|\bdot\b)\x20?[A-Za-z0-9-]++)++",
        r"@|[\[(]at[\])]|\x20at\x20[^\x20]+(?:\x20dot\x20|\.[a-z])",
    ),
    Pattern("ip", r"(?<![0-9.])[0-9]{1,3}(?:\x20?\[?\.\]?\x20?[0-9]{1,3}){3}(?![0-9])", _NUMBERS),
    Pattern("card", r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){2,3}(?:[\x20-]?[0-9]{1,3})?(?![0-9])", _NUMBERS),
    Pattern("phone", r"(?<![0-9A-Za-z+])[+(]?[0-9]{1,4}\)?(?:[\x20./-]?\(?[0-9]{2,4}\)?){3}(?![0-9])", _NUMBERS),
    Pattern("phone", r"(?<![0-9A-Za-z+])[+(]?[0-9]{2,4}\)?(?:[\x20./-]?\(?[0-9]{2,4}\)?){2}(?![0-9])", _NUMBERS),
)
# Words before a span that announce its kind.
CUES = {"email": "mail|contact|write", "ip": "ip|host|server|address", "card": "card|visa|account|pay", "phone": "phone|tel|call|mobile|fax"}


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits' check sum is right: from the right, every second digit counts double, less 9 if above 9."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _passes(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern is valid."""
    count = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|\z)){4}\z")
    if kind == "card":
        return F.when(count.between(13, 19), _luhn(_digits(match))).otherwise(False)
    return count.between(9, 15) if kind == "phone" else match.contains("@")


def _matches(rows: DataFrame, patterns: tuple[Pattern, ...]) -> DataFrame:
    """Adds for each pattern an array of its matches with their places and what stands before and after them."""
    names = [f"found_{i}" for i in range(len(patterns))]
    none = F.array().cast("array<string>")
    text, hints = F.col("text"), sorted({p.hint for p in patterns})
    hinted = [F.col(f"hint_{hints.index(p.hint)}") for p in patterns]
    cut = [F.when(hint, F.regexp_extract_all(text, F.lit(p.pattern), F.lit(0))).otherwise(none).alias(f"{n}_match") for n, p, hint in zip(names, patterns, hinted, strict=True)]
    gaps = [F.when(hint, F.split(text, p.pattern)).otherwise(none).alias(f"{n}_gap") for n, p, hint in zip(names, patterns, hinted, strict=True)]
    others = [name for name in rows.columns if name != "text"]

    def placed(name: str) -> Column:
        gap = F.col(f"{name}_gap")
        parts = F.arrays_zip(F.col(f"{name}_match").alias("match"), gap.alias("before"), F.slice(gap, F.lit(2), F.greatest(F.size(gap), F.lit(1))).alias("after"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<match:string,start:int,end:int,before:string,after:string>>").alias("found"))

        def add(state: Column, part: Column) -> Column:
            begin = state.at + F.length(part.before)
            end = begin + F.coalesce(F.length(part.match), F.lit(0))
            one = F.struct(part.match.alias("match"), begin.alias("start"), end.alias("end"), F.right(part.before, F.lit(24)).alias("before"), F.left(part.after, F.lit(1)).alias("after"))
            return F.struct(end.alias("at"), F.concat(state.found, F.array(one)).alias("found"))

        # The last part is what follows the last match.
        return F.filter(F.aggregate(parts, start, add, lambda state: state.found), lambda x: x.match.isNotNull()).alias(name)

    rows = rows.select("*", *(text.rlike(hint).alias(f"hint_{i}") for i, hint in enumerate(hints)))
    return rows.select(*others, "text", *cut, *gaps).select(*others, "text", *map(placed, names))


# The features of a candidate, each with its number of values; a form is their number in mixed places.
_FEATURES = {"kind": len(KINDS), "digits": 21, "groups": 6, "opens": 3, "valid": 2, "spaced": 2, "before": 4, "after": 4, "cue": 2}


def _form(kind: str, x: Column) -> Column:
    def beside(letter: Column) -> Column:
        return F.when(F.coalesce(letter, F.lit("")).rlike(r"\A\s?\z"), 0).when(letter.rlike("[0-9]"), 1).when(letter.rlike(r"\p{L}"), 2).otherwise(3)

    values = {
        "kind": F.lit(KINDS.index(kind)),
        "digits": F.least(F.length(_digits(x.match)), F.lit(20)),
        "groups": F.least(F.size(F.regexp_extract_all(x.match, F.lit("[0-9]+"), F.lit(0))), F.lit(5)),
        "opens": F.when(x.match.startswith("+"), 1).when(x.match.startswith("("), 2).otherwise(0),
        "valid": _passes(kind, x.match).cast("int"),
        "spaced": x.match.contains(" ").cast("int"),
        "before": beside(F.right(x.before, F.lit(1))),
        "after": beside(x.after),
        "cue": F.lower(x.before).rlike(CUES[kind]).cast("int"),
    }
    form = F.lit(0)
    for name, size in _FEATURES.items():
        form = form * size + values[name]
    return form


def _features(form: str) -> Column:
    """A form's features as a vector."""
    left, found = F.col(form), []
    for size in reversed(_FEATURES.values()):
        found.append((left % size).cast("double"))
        left = F.floor(left / size)
    return array_to_vector(F.array(*reversed(found)))


def _taken_forms(candidates: DataFrame) -> dict[int, float]:
    """The forms that boosted trees find good enough for their kind, with their scores."""
    counts = candidates.select(F.explode("candidates").alias("c")).groupBy("c.form").agg(F.count("*").alias("all"), F.count_if("c.strict").alias("strict"))
    counts = stored(counts, "personal-forms").withColumn("features", _features("form"))
    seen = counts.agg(F.sum("strict").alias("strict"), F.sum("all").alias("all")).first()
    if not seen.strict or seen.strict == seen.all:
        return {}
    confirmed = counts.select("form", "features", F.lit(1.0).alias("label"), F.col("strict").cast("double").alias("weight"))
    others = counts.select("form", "features", F.lit(0.0).alias("label"), (F.col("all") - F.col("strict")).cast("double").alias("weight"))
    examples = confirmed.unionAll(others).where("weight > 0").coalesce(1).sortWithinPartitions("form", "label")
    trees = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, weightCol="weight", seed=1).fit(examples)
    scored = trees.transform(counts).withColumn("score", F.round(vector_to_array("probability")[1], 6))
    kind = F.floor(F.col("form") / (_size() // len(KINDS))).alias("kind")
    levels = scored.groupBy(kind, "score").agg((F.sum("strict") / F.sum("all")).alias("precision"), F.collect_list("form").alias("forms"))
    failed = F.max(F.when(F.col("precision") < PRECISION, F.col("score"))).over(Window.partitionBy("kind"))
    taken = levels.withColumn("failed", failed).where("failed is null or score > failed").select(F.explode("forms").alias("form"), "score")
    return {row.form: row.score for row in taken.collect()}


def _size() -> int:
    size = 1
    for values in _FEATURES.values():
        size *= values
    return size


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``strict`` and ``spans``, arrays of (kind, start, end) in code points.

    ``strict`` holds the matches of the strict rules that pass their check,
    leftmost first and without overlaps within a kind; ``spans`` adds the
    candidates taken by the trees that overlap none of them. Both are in order
    of kind, as in ``KINDS``, then start. Kinds are numbers of ``KINDS``.

    A null or empty text has none. Repeated rows are read one by one, other
    columns are ignored, and an empty table gives no rows.
    """
    rows = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    patterns = STRICT + LOOSE
    found = _matches(rows, patterns)

    def place(kind: str, x: Column) -> list[Column]:
        return [F.lit(KINDS.index(kind)).alias("kind"), x.start.alias("start"), x.end.alias("end")]

    def valid(name: str, kind: str) -> Column:
        return F.transform(F.filter(name, lambda x: _passes(kind, x.match)), lambda x: F.struct(*place(kind, x)))

    def described(name: str, kind: str) -> Column:
        return F.transform(name, lambda x: F.struct(*place(kind, x), _form(kind, x).alias("form")))

    strict = [valid(f"found_{i}", p.kind) for i, p in enumerate(STRICT)]
    loose = [described(f"found_{i}", p.kind) for i, p in enumerate(LOOSE, len(STRICT))]
    found = found.select("id", F.concat(*strict).cast(_PLACE).alias("strict"), F.concat(*loose).alias("loose"))
    known = F.transform(
        "loose", lambda x: F.struct(x.kind.alias("kind"), x.start.alias("start"), x.end.alias("end"), x.form.alias("form"),
                                    F.exists("strict", lambda s: (s.kind == x.kind) & (s.start == x.start) & (s.end == x.end)).alias("strict"))
    )
    found = stored(found.select("id", "strict", known.alias("candidates")), "personal-candidates")

    taken = _taken_forms(found)
    scores = F.map_from_arrays(F.lit(list(taken)), F.lit(list(taken.values()))) if taken else F.lit(None).cast("map<int,double>")
    more = F.transform(
        F.filter("candidates", lambda x: ~x.strict & scores[x.form].isNotNull()),
        lambda x: F.struct(x.start.alias("start"), x.end.alias("end"), x.kind.alias("kind"), scores[x.form].alias("score")),
    )
    sure = F.transform("strict", lambda x: F.struct(x.start.alias("start"), x.end.alias("end"), x.kind.alias("kind"), F.lit(2.0).alias("score")))
    found = found.select("id", "strict", F.array_sort(F.array_distinct(F.concat(sure, more))).alias("all"))

    def beaten(x: Column, other: Column, earlier: bool) -> Column:
        """Whether the other span overlaps this one and is surer."""
        surer = other.score >= x.score if earlier else other.score > x.score
        return F.coalesce((other.start < x.end) & (x.start < other.end) & surer, F.lit(False))

    own = F.filter("all", lambda x, i: (x.score == 2) | ~(beaten(x, F.get("all", i - 1), True) | beaten(x, F.get("all", i + 1), False)))
    spans = F.array_sort(F.transform(own, lambda x: F.struct(x.kind.alias("kind"), x.start.alias("start"), x.end.alias("end"))))
    return found.select(F.col("id").alias(key), "strict", spans.alias("spans"))
