"""Find and redact personal data: format rules, and boosted trees that judge wider candidates.

Spans of four kinds (email, ip, card, phone) are exact matches of a format that
also pass its check, such as a card number's check digit. Beyond them, wide
generators propose overlapping candidates for keys and passwords, personal
numbers and contacts. A gradient-boosted model scores each candidate by its
format and the words before it, and a threshold per kind, set on examples that
the fit has not seen, decides which become spans.

All of it is column expressions on the text, the fitted trees included, so
documents are neither shuffled nor sent to Python. A null or empty text has no
spans. Positions count code points from 0, ends are exclusive. Repeated rows
get equal spans, and only the text column is read.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Formats by kind. Each starts where a run of its characters starts or where the last match ended,
# and never gives back what it took; both keep very long runs from being tried again and again.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET_NAMES = r"(?:password|passwd|pwd|token|secret|api.?key|access.?key|credential)"
ASSIGNED = r"""["']?\s{0,8}[=:]{1,2}[=>]?\s{0,8}"""
CANDIDATES = {
    "secret": r"(?:\G|(?<![A-Za-z0-9_/+-]))(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+",
    # Telephone, card and tax numbers, also where they run into other digits across a space.
    "number": r"(?<![0-9])(?:\+[0-9]{1,3}[\x20().-]{0,2}[0-9]{3}[\x20().-]{0,2}[0-9]{3}[\x20.-]?[0-9]{4}"
    r"|[0-9]{3}[\x20.-][0-9]{2,3}[\x20.-][0-9]{4}|[0-9]{14,19})(?![0-9])",
    "contact": r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++",
    # Whatever a secret's name is set to: all between quotes, or up to white space. The first look
    # back is short, so that the long one is tried at few places.
    "password": r"""(?i)(?<=[=:>\s"'])(?=[^\s"'=>])(?<=[=:][=>]?\s{0,8}["']?)"""
    rf"""(?:(?<={SECRET_NAMES}{ASSIGNED}")[^"\n]++(?=")|(?<={SECRET_NAMES}{ASSIGNED}')[^'\n]++(?=')"""
    rf"""|(?<={SECRET_NAMES}{ASSIGNED}["']?)\S*[^\s.,;:)"'])""",
}
KINDS = [*FORMATS, *CANDIDATES]
# A text without the sign can't hold the kind.
SIGNS = {"email": "@", "phone": r"\+", "contact": "@", "password": rf"(?i){SECRET_NAMES}{ASSIGNED}"}

FEATURES = (
    "length",
    "digits",
    "upper_case",
    "separators",
    "hex_only",
    "mixed_runs",
    "check_digit",
    "country_code",
    "secret_before",
    "person_before",
    "stand_in",
)
CONTEXT_CHARS = 24
# Array elements that are folded at a time.
RUN = 128
SECRET_WORDS = rf"(?i){SECRET_NAMES}\W*$"
PERSON_WORDS = r"(?i)(?:ssn|social security|passport|tax id|call|phone|tel|mobile|fax|contact|write to|mail)\W*$"

# What stands after a secret's name where no secret is given: types, empty values, form labels, running text, variables.
STAND_INS = (
    "required optional string text null none nil undefined true false empty hidden forgot remember enter change see"
    " your the a an this that to is it you we in of for and or not no must should password token secret"
).split()
STAND_IN = rf"(?i)^(?:{'|'.join(STAND_INS)}|your[ _-].*|\*+|<[^<>]*>|\$?\{{.*\}})$"

# Anything but the punctuation that encloses or ends a value in running text.
TELLING = r"""[^\s.,;:!?()\[\]{}<>"']"""

SPANS = "array<struct<start:int,place:int,end:int,kind:string,value:string,before:string>>"
TRAINING_EXAMPLES = 8000
TREES, DEPTH = 12, 3


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, though functions over arrays ask for it at every element."""
    return F.transform(F.array(value), lambda known: use(known))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each total so far of an array of whole numbers from 0 up, by ``combine`` (such as a sum).

    Every step of a fold copies the array that it makes, so short runs are
    folded first, and then their totals. That keeps long texts fast.
    """

    def scan(items: Column) -> Column:
        def step(state: Column, item: Column) -> Column:
            total = combine(state["total"], item)
            return F.struct(total.alias("total"), F.concat(state["all"], F.array(total)).alias("all"))

        first = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(items, first, step, lambda state: state["all"])

    def joined(runs: Column) -> Column:
        totals = scan(F.transform(runs, lambda run: F.coalesce(F.get(run, F.size(run) - 1), F.lit(0))))
        before = F.concat(F.array(F.lit(0)), F.slice(totals, F.lit(1), F.size(runs) - 1))
        return F.flatten(F.zip_with(runs, before, lambda run, total: F.transform(run, lambda x: combine(total, x))))

    def in_runs(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(values), F.lit(RUN))
        return F.transform(starts, lambda start: scan(F.slice(values, start + 1, F.lit(RUN))))

    return given(given(values, in_runs), joined)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Every match with its position, its kind's place among all kinds, and the text before it."""

    def span(match: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(match["value"])).alias("start"),
            F.lit(KINDS.index(kind)).alias("place"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            match["value"].alias("value"),
            F.right(match["before"], F.lit(CONTEXT_CHARS)).alias("before"),
        )

    def located(pairs: Column) -> Column:
        sizes = F.transform(pairs, lambda pair: F.length(pair["before"]) + F.length(pair["value"]))
        return F.zip_with(pairs, running(sizes, lambda a, b: a + b), span)

    def paired(value: Column) -> Column:
        before = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(value))
        return F.zip_with(before, value, lambda b, v: F.struct(b.alias("before"), v.alias("value")))

    found = given(given(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), paired), located).cast(SPANS)
    return F.when(text.rlike(SIGNS.get(kind, "[0-9]")), found).otherwise(F.array().cast(SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit fits as a check digit: every second one from the right counts double, digits summed."""

    def weigh(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weigh) % 10 == 0


def _is_valid(span: Column) -> Column:
    """The check that a format match must pass besides its pattern."""
    digits = _digits(span["value"])
    size = F.length(digits)

    def fits_a_byte(part: Column) -> Column:
        # Long runs can't be cast; leading zeros don't count.
        number = F.ltrim(part, F.lit("0"))
        return (F.length(number) < 3) | ((F.length(number) == 3) & (number <= "255"))

    return (
        F.when(span["kind"] == "ip", F.forall(F.split(span["value"], r"\."), fits_a_byte))
        .when(span["kind"] == "card", F.when(size.between(14, 19), _passes_luhn(digits)).otherwise(False))
        .when(span["kind"] == "phone", size.between(10, 15))
        .otherwise(True)
    )


def format_spans(text: Column) -> Column:
    """The spans of the four formats, in order of start and kind; formats may overlap each other."""
    found = F.concat(*(_matches(text, kind, pattern) for kind, pattern in FORMATS.items()))
    return F.array_sort(F.filter(found, _is_valid))


def candidate_spans(text: Column) -> Column:
    """What the wide generators propose; candidates may overlap."""
    return F.concat(*(_matches(text, kind, pattern) for kind, pattern in CANDIDATES.items()))


def candidate_features(span: Column) -> list[Column]:
    """Format and context of a candidate, in the order of ``FEATURES``."""
    value, size = span["value"], F.length(span["value"])
    return [
        size.cast("double"),
        F.length(_digits(value)) / size,
        F.length(F.regexp_replace(value, "[^A-Z]", "")) / size,
        F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")) / size,
        value.rlike("^[0-9a-f]*$").cast("double"),
        F.regexp_count(value, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]")) / size,
        F.when(F.length(_digits(value)).between(14, 19), _passes_luhn(_digits(value))).otherwise(False).cast("double"),
        value.startswith("+").cast("double"),
        span["before"].rlike(SECRET_WORDS).cast("double"),
        span["before"].rlike(PERSON_WORDS).cast("double"),
        span["value"].rlike(STAND_IN).cast("double"),
    ]


def training_texts(spark: SparkSession, examples: int = TRAINING_EXAMPLES) -> DataFrame:
    """Made-up texts with one value each, and whether the value is private (``label``).

    The values are drawn from hashes, so reruns agree.
    """
    hexes = F.sha2(F.col("id").cast("string"), 256)
    numbers = F.translate(hexes, "abcdef", "314159")
    letters = F.upper(F.regexp_replace(F.base64(F.unhex(hexes)), "[^A-Za-z0-9]", ""))

    def cut(values: Column, *sizes: int) -> list[Column]:
        starts = [1 + sum(sizes[:i]) for i in range(len(sizes))]
        return [F.substring(values, start, size) for start, size in zip(starts, sizes, strict=True)]

    length = 16 + F.col("id") % 25
    words = F.translate(hexes, "0123456789", "ghijklmnop")
    stand_in = F.element_at(F.array(*map(F.lit, STAND_INS)), (F.pmod(F.xxhash64("id"), F.lit(len(STAND_INS))) + 1).cast("int"))
    private = [
        F.concat(F.lit("sign in with password="), F.substring(hexes, F.lit(1), length)),
        F.concat(F.lit('set token = "'), F.substring(hexes, F.lit(1), length), F.lit('" there')),
        F.concat(F.lit("it was AKIA"), F.substring(letters, 1, 16), F.lit(" that")),
        F.concat(F.lit("the api key "), F.substring(letters, 1, 32)),
        F.concat(F.lit("his SSN "), F.concat_ws("-", *cut(numbers, 3, 2, 4))),
        F.concat(F.lit("please call "), F.concat_ws("-", *cut(numbers, 3, 3, 4))),
        F.concat(F.lit("and +1 ("), F.concat_ws(") ", *cut(numbers, 3, 3)), F.lit("-0199 4000")),
        F.concat(F.lit("write to jo"), F.substring(hexes, 1, 5), F.lit("@mailhost")),
        F.concat(F.lit("with password="), F.substring(words, F.lit(1), 4 + F.col("id") % 7), F.substring(numbers, 1, 1)),
        F.concat(F.lit("the password: "), F.concat_ws("-", *cut(words, 7, 5, 7)), F.lit(" works")),
        F.concat(F.lit("pwd: "), F.substring(words, F.lit(1), 4 + F.col("id") % 9), F.lit(" for now")),
        F.concat(F.lit('"secret": "'), F.substring(letters, F.lit(1), 4 + F.col("id") % 9), F.lit('"}')),
        F.concat(F.lit("token="), F.substring(numbers, F.lit(1), 4 + F.col("id") % 5)),
    ]
    public = [
        F.concat(F.lit("on the day 20"), F.concat_ws("-", *cut(numbers, 2, 2, 2)), F.lit(" 10:00")),
        F.concat(F.lit("a total of "), F.substring(numbers, 1, 8), F.lit(" people")),
        F.concat(F.lit("order no "), F.concat_ws("-", *cut(numbers, 4, 4))),
        F.concat(F.lit("see chapter-"), F.substring(numbers, 1, 2), F.lit("-how-to-cook-rice")),
        F.concat(F.lit("in section_"), F.substring(numbers, 1, 3), F.lit("/introduction")),
        F.concat(F.lit("the internationalization"), F.substring(numbers, 1, 2), F.lit(" effort")),
        F.concat(F.lit("sold 3@"), F.substring(numbers, 1, 2), F.lit(" each")),
        F.concat(F.lit("the password: "), stand_in, F.lit(" field")),
        F.concat(F.lit("open(token="), stand_in, F.lit(")")),
    ]
    # A long number is private when its check digit makes it a card's.
    long_number = F.substring(numbers, 1, 16)
    choices = [(t, F.lit(True)) for t in private] + [(t, F.lit(False)) for t in public]
    choices += [(F.concat(F.lit("with "), long_number), _passes_luhn(long_number))] * 3
    choice = (F.col("id") % len(choices) + 1).cast("int")
    texts, is_private = (F.element_at(F.array(*columns), choice) for columns in zip(*choices, strict=True))
    return spark.range(0, examples, 1, 2).select("id", texts.alias("text"), is_private.cast("double").alias("label"))


def _tree_score(lines: list[str], features: list[Column]) -> Column:
    """One fitted tree, printed as nested If, Else and Predict lines, as a column."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    index, bound = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree_score(lines, features)
    lines.pop(0)
    return F.when(features[int(index)] <= float(bound), low).otherwise(_tree_score(lines, features))


class CandidateModel:
    """The fitted trees and the score from which a candidate of each kind counts as private."""

    def __init__(self, trees: list[str], weights: list[float], thresholds: dict[str, float]):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds

    def accepts(self, span: Column) -> Column:
        features = candidate_features(span)
        trees = [
            weight * _tree_score(tree.splitlines()[1:], features)
            for tree, weight in zip(self.trees, self.weights, strict=True)
        ]
        # The model's probability for a margin m is 1 / (1 + exp(-2 m)).
        score = 1 / (1 + F.exp(-2 * reduce(Column.__add__, trees)))
        threshold = F.coalesce(*(F.when(span["kind"] == k, F.lit(t)) for k, t in self.thresholds.items()), F.lit(2.0))
        return score >= threshold


def fit_candidates(texts: DataFrame, trees: int = TREES, depth: int = DEPTH) -> CandidateModel:
    """Fit on ``id``, ``text`` and ``label``; a quarter of the texts is kept back to set the thresholds.

    A kind's threshold lies above every kept-back candidate that is not private, and at 0.5 at least.
    """
    spans = texts.select("id", "label", F.explode(candidate_spans(F.col("text"))).alias("span"))
    columns = [f.alias(name) for f, name in zip(candidate_features(F.col("span")), FEATURES, strict=True)]
    rows = spans.select("id", "label", F.col("span.kind").alias("kind"), *columns)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).persist()
    kept_back = F.crc32(F.col("id").cast("string")) % 4 == 0
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(rows.filter(~kept_back))
    scored = model.transform(rows.filter(kept_back)).withColumn("score", vector_to_array("probability")[1])
    highest = scored.groupBy("kind").agg(F.max(F.when(F.col("label") == 0, F.col("score"))).alias("score"))
    thresholds = {row["kind"]: max(0.5, (row["score"] or 0.0) + 1e-6) for row in highest.collect()}
    rows.unpersist()
    return CandidateModel([tree.toDebugString for tree in model.trees], list(model.treeWeights), thresholds)


def _uncovered(span: Column, others: Column) -> Column:
    """What the other spans leave of a span's value."""

    def cut(state: Column, other: Column) -> Column:
        gap = F.substring(span["value"], state["at"] - span["start"] + 1, other["start"] - state["at"])
        return F.struct(F.greatest(state["at"], other["end"]).alias("at"), F.concat(state["left"], gap).alias("left"))

    def finish(state: Column) -> Column:
        return F.concat(state["left"], F.substring(span["value"], state["at"] - span["start"] + 1, F.length(span["value"])))

    first = F.struct(span["start"].alias("at"), F.lit("").alias("left"))
    return F.aggregate(F.array_sort(others), first, cut, finish)


def _ends_before(spans: Column) -> Column:
    """Where the spans before each of the sorted spans have all ended."""
    ends = running(F.transform(spans, lambda span: span["end"]), lambda a, b: F.greatest(a, b))
    return F.concat(F.array(F.lit(0)), ends)


def _overlapping(spans: Column) -> Column:
    """Sorted spans in groups: a span that begins after all before it have ended opens the next group."""

    def first_places(ends: Column) -> Column:
        opens = F.transform(spans, lambda span, i: F.when((i == 0) | (span["start"] >= ends[i]), i))
        return F.array_compact(opens)

    def cut(places: Column) -> Column:
        nexts = F.concat(F.slice(places, F.lit(2), F.size(places)), F.array(F.size(spans)))
        groups = F.zip_with(places, nexts, lambda place, following: F.slice(spans, place + 1, following - place))
        return F.when(F.size(places) > 0, groups).otherwise(F.array().cast(f"array<{SPANS}>"))

    return given(given(_ends_before(spans), first_places), cut)


def with_spans(docs: DataFrame, model: CandidateModel) -> DataFrame:
    """Each document as a struct ``doc``, with ``formats`` (format spans) and ``spans`` (all spans).

    An accepted candidate is left out only where format spans and the candidates
    before it cover it, punctuation at its ends aside; otherwise it stands beside them.
    """

    def add(spans: Column, span: Column) -> Column:
        overlapping = F.filter(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))
        covered = (F.size(overlapping) > 0) & ~_uncovered(span, overlapping).rlike(TELLING)
        return F.when(covered, spans).otherwise(F.concat(spans, F.array(span)))

    def settle(group: Column) -> Column:
        def of_kind(kind: str) -> Column:
            return F.filter(group, lambda span: span["kind"] == kind)

        formats, candidates = (F.concat(*map(of_kind, kinds)) for kinds in (FORMATS, CANDIDATES))
        return F.when(F.size(group) == 1, group).otherwise(F.aggregate(candidates, formats, add))

    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(
        F.struct("*").alias("doc"),
        format_spans(text).alias("formats"),
        F.filter(candidate_spans(text), model.accepts).alias("accepted"),
    )
    found = found.select("doc", "formats", F.array_sort(F.concat("formats", "accepted")).alias("all"))
    spans = given(F.col("all"), lambda found: F.array_sort(F.flatten(F.transform(_overlapping(found), settle))))
    return found.select("doc", "formats", spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; where spans overlap, the first kind shows."""

    def without(wide: Column, ends: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            return F.decode(F.substring(wide, 4 * start + 1, 4 * (end - start)), "UTF-32")

        def piece(span: Column, i: Column) -> Column:
            mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] >= ends[i], F.concat(part(ends[i], span["start"]), mark)).otherwise("")

        rest = part(ends[F.size(ends) - 1], (F.octet_length(wide) / 4).cast("int"))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    # With four bytes for every character, a part of the text is found without reading all before it.
    found = given(F.encode(text, "UTF-32"), lambda wide: given(_ends_before(spans), lambda ends: without(wide, ends)))
    return F.when(F.size(spans) > 0, found).otherwise(text)


def redact(docs: DataFrame, model: CandidateModel) -> DataFrame:
    """The documents with private spans replaced in their texts; other columns stay as they are."""
    found = with_spans(docs, model)
    text = redacted(F.col("doc.text"), F.col("spans"))
    found = found.select("doc", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))
