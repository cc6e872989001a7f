"""Personal data: fixed patterns, and boosted trees over the spans that loose patterns propose.

Four patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in their usual form.  People also write "jo (at) example dot org" or
"call (017) 555-7713", so loose patterns propose further spans of each kind,
overlapping and mostly wrong.  Boosted trees judge each by its format (length,
digits, groups, separators) and its context (the characters beside it and words
like "call" before it), and a threshold for each kind, calibrated on held-out
spans to a given precision, decides.

*Learning.*  All texts of the corpus supply the examples.  Spans that the fixed
patterns find are rewritten in the ways people disguise or shorten them, half of
them behind a word that announces the kind; these are the positive examples.
Loose spans that touch no fixed one are the negative ones.

*Scanning.*  The trees become one SQL expression.  All work on the texts is
done by Spark's own functions on each row, without a shuffle or Python code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import stored

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95
_BLOCK = 512
_BESIDE = 32

# For each kind a cheap sign that a text may hold it, then the pattern.  Possessive quantifiers and looks behind keep
# the time in proportion to the text; the spans stay the same.
_FIXED = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"\.[0-9]++\.", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_AT = r"(?:\x20?[(\[<{]\x20?at\x20?[)\]>}]\x20?|\x20at\x20|\x20?@\x20?)[a-z0-9-]++"
_DOT = r"(?:\x20?[(\[<{]\x20?dot\x20?[)\]>}]\x20?|\x20dot\x20|\x20?\.\x20?)[a-z0-9-]++"
_LOOSE = {
    "email": (f"(?i){_AT}{_DOT}", rf"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++{_AT}(?:{_DOT}){{1,4}}"),
    "ip": ("[0-9]", r"(?<![0-9])[0-9]{1,3}(?:\x20?[.,:_-]\x20?[0-9]{1,3}){3}(?![0-9])"),
    "card": ("[0-9]", r"(?<![0-9])[0-9](?:[\x20.,/_-]{0,2}[0-9]){11,18}(?![0-9])"),
    "phone": ("[0-9]", r"(?<![0-9])[(]?[0-9](?:[)\x20.,/-]{0,3}[0-9]){6,14}(?![0-9])"),
}
# Words that announce each kind.
CUES = {
    "email": ("mail", "e-mail", "write to", "contact"),
    "ip": ("ip", "host", "server", "from address"),
    "card": ("card", "visa", "mastercard", "credit"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
}
# How people write the fixed forms otherwise: pattern and replacement.
_DISGUISES = {
    "email": [("@", " at "), ("@", " (at) "), ("@", "[at]"), (r"@(.*)\.", " (at) $1 dot "), (r"@(.*)\.", " at $1 dot ")],
    "ip": [(r"\.", "-"), (r"\.", " . "), (r"\.", ":")],
    "card": [(r"[ -]?([0-9]{4})[ -]?([0-9]{4})[ -]?([0-9]{4})[ -]?([0-9]{4})", f"$1{s}$2{s}$3{s}$4") for s in (".", "/", "  ")],
    "phone": [(r"^\+[0-9]+[ .-]*", ""), (r"^\+[0-9]+\D*([0-9]+)\D*([0-9]+)\D*([0-9]+)$", "$1-$2-$3"),
              (r"^\+[0-9]+\D*([0-9]+)\D*([0-9]+)\D*([0-9]+)$", "$1.$2.$3"), (r"^\+[0-9]+\D*([0-9]+)\D*([0-9]+)\D*([0-9]+)$", "$1 $2 $3")],
}


def _bound(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it, also inside functions of elements."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, join) -> Column:
    """Running results of ``join`` over an array, in blocks so that time doesn't grow with the square of its length."""
    def simple(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(
            F.when(F.size(done) == 0, x).otherwise(join(F.try_element_at(done, F.lit(-1)), x)))))

    def blocks(every: Column) -> Column:
        count = F.floor((F.size(every) - 1) / _BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), count), lambda b: simple(F.slice(every, b * _BLOCK + 1, F.lit(_BLOCK))))

    def joined(parts: Column) -> Column:
        ends = simple(F.transform(parts, lambda b: F.try_element_at(b, F.lit(-1))))
        before = F.concat(F.array(F.lit(None).cast("int")), ends)
        return F.flatten(F.zip_with(parts, F.slice(before, F.lit(1), F.size(parts)), lambda part, end: F.when(
            end.isNull(), part).otherwise(F.transform(part, lambda x: join(end, x)))))

    return _bound(_bound(values, blocks), joined)


def _spans(matches: Column, gaps: Column) -> Column:
    """``start, end, text, before, after`` of each match; ``gaps`` are the pieces of the text between them."""
    def placed(pieces: Column) -> Column:
        ends = _running(F.transform(pieces, lambda x: F.length(x["text"]) + F.length(x["gap"])), lambda a, b: a + b)
        return F.zip_with(pieces, ends, lambda x, end: F.struct(
            (end - F.length(x["text"])).alias("start"), end.alias("end"), x["text"].alias("text"),
            F.right(x["gap"], F.lit(_BESIDE)).alias("before"), F.left(x["next"], F.lit(1)).alias("after")))

    # There is one more gap than there are matches.
    pieces = F.arrays_zip(matches.alias("text"), F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"),
                          F.slice(gaps, F.lit(2), F.size(matches)).alias("next"))
    return F.when(F.size(matches) > 0, _bound(pieces, placed)).otherwise(F.array().cast(_SPANS))


_SPANS = "array<struct<start:int,end:int,text:string,before:string,after:string>>"


def _valid(kind: str, text: Column) -> Column:
    """Whether a match of the fixed pattern is what it looks like."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind == "ip":
        return text.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _located(docs: DataFrame, patterns: dict[str, tuple[str, str]], name: str) -> DataFrame:
    """``docs`` with a column of spans for each kind; ``docs`` has the text in ``body``."""
    pieces = {}
    for kind, (sign, pattern) in patterns.items():
        body = F.when(F.col("body").rlike(sign), F.col("body")).otherwise("")
        pieces |= {f"matches_{kind}": F.regexp_extract_all(body, F.lit(pattern), F.lit(0)),
                   f"gaps_{kind}": F.split(body, pattern, -1)}
    found = docs.withColumns(pieces).withColumns(
        {f"{name}_{k}": _spans(F.col(f"matches_{k}"), F.col(f"gaps_{k}")) for k in patterns})
    return found.drop(*pieces)


def _fixed(docs: DataFrame) -> DataFrame:
    return _located(docs, _FIXED, "fixed").withColumns({
        f"fixed_{k}": F.filter(f"fixed_{k}", lambda x: _valid(k, x["text"])) for k in KINDS})


def _features(kind: str, span: Column) -> list[Column]:
    """What the trees see of a span: its format, then its context."""
    text, before, after = span["text"], span["before"], span["after"]
    groups = F.filter(F.split(text, "[^0-9]+"), lambda g: g != "")
    longest = F.array_max(F.transform(groups, lambda g: F.length(g)))
    cue = "(?i)\\b(?:" + "|".join(CUES[kind]) + ")\\b"
    ending = F.regexp_extract(text, "[A-Za-z]*$", 0)
    features = [F.lit(KINDS.index(kind)), F.length(text), F.length(F.regexp_replace(text, "[^0-9]", "")), F.size(groups),
                longest, F.length(F.get(groups, F.lit(0))), F.length(F.try_element_at(groups, F.lit(-1))),
                F.length(F.regexp_replace(text, "[^\x20]", "")), F.length(F.regexp_replace(text, "[^.]", "")),
                text.rlike(r"[\[({<]"), F.length(ending), text.rlike("[.\x20)\\]][a-z]{2,4}$"),
                before.rlike("[\\p{L}\\p{N}]$"), after.rlike("[\\p{L}\\p{N}]"), before.rlike(cue)]
    return [F.coalesce(f.cast("double"), F.lit(0.0)) for f in features]


def _examples(docs: DataFrame) -> DataFrame:
    """``kind, label, features`` of the spans in all documents; ``held`` marks a fifth for calibration.

    Spans that look alike to the trees are one row, and ``times`` says how many
    there are, so fitting works on far fewer rows than there are spans.
    """
    found = stored(_located(_fixed(docs), _LOOSE, "loose").drop("body"), "personal-spans")
    every = F.flatten(F.array(*[f"fixed_{k}" for k in KINDS]))
    parts = []
    for kind in KINDS:
        span = F.col("span")
        plain = found.select(F.explode(f"fixed_{kind}").alias("span")).distinct()
        turn = F.pmod(F.xxhash64(span["text"], span["before"]), F.lit(1 << 30))
        cues = F.array(*map(F.lit, CUES[kind]))
        before = F.when(turn % 2 == 0, F.concat(span["before"], F.lit(" "), F.get(cues, (turn / 2 % len(CUES[kind])).cast("int")),
                                                F.lit(": "))).otherwise(span["before"])
        written = F.array(*[F.regexp_replace(span["text"], p, r) for p, r in _DISGUISES[kind]])
        positive = (plain.select(span, before.alias("before"), F.explode(written).alias("text"))
                    .where(F.regexp_extract("text", _LOOSE[kind][1], 0) == F.col("text")).where("text != span.text")
                    .select(F.struct("text", "before", span["after"].alias("after")).alias("span"), F.lit(1.0).alias("label")))
        negative = (found.where(F.size(every) == 0).select(F.explode(f"loose_{kind}").alias("span"))
                    .select(F.struct("span.text", "span.before", "span.after").alias("span"), F.lit(0.0).alias("label"))
                    .distinct())
        parts.append(positive.union(negative).select(
            F.lit(kind).alias("kind"), "label", F.array(*_features(kind, span)).alias("features"),
            (F.pmod(F.xxhash64(span["text"]), F.lit(5)) == 0).alias("held")))
    alike = reduce(DataFrame.union, parts).groupBy("kind", "label", "features", "held")
    return stored(alike.agg(F.count(F.lit(1)).cast("double").alias("times")).coalesce(8), "personal-examples")


def _tree(lines: list[str]) -> str:
    """A printed tree as SQL over the array ``x.features``; takes its lines off the list."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return f"{float(line.split()[-1])}D"
    _, _, feature, _, limit = line.rstrip(")").split()
    low = _tree(lines)
    lines.pop(0)  # the "Else" line
    return f"CASE WHEN x.features[{feature}] <= {float(limit)}D THEN {low} ELSE {_tree(lines)} END"


class PersonalDataModel:
    """Boosted trees over loose spans, as the SQL of their score, with a threshold for each kind."""

    def __init__(self, trees: list[str], weights: list[float], thresholds: dict[str, float]):
        votes = [f"{w}D * {_tree(tree.splitlines()[1:])}" for tree, w in zip(trees, weights)]
        self.score, self.thresholds = " + ".join(votes), thresholds

    def chosen(self, spans: str, kind: str) -> Column:
        """The spans of a kind, from the column ``spans``, that reach the threshold."""
        return F.expr(f"filter({spans}, x -> {self.score} >= {self.thresholds[kind]}D)")


def learn_personal_data(docs: DataFrame, text: str = "text", precision: float = PRECISION,
                        disguised: float = 0.1) -> PersonalDataModel:
    """Trees and thresholds learned from all rows of ``docs``.

    A kind's threshold is the lowest at which held-out spans reach ``precision``,
    when there is one disguised form for ``1 / disguised`` plain ones.  A kind
    that can't reach it, or a table without examples, adds no spans.
    """
    examples = _examples(docs.select(_body(text)))
    fitted = examples.where("not held")
    labels = {r[0] for r in fitted.select("label").distinct().collect()}
    if len(labels) < 2:
        return PersonalDataModel([], [], {})
    model = GBTClassifier(featuresCol="vector", weightCol="times", maxDepth=4, maxIter=15, stepSize=0.3, seed=3).fit(
        fitted.select("label", "times", array_to_vector("features").alias("vector")))
    learned = PersonalDataModel([t.toDebugString for t in model.trees], list(model.treeWeights), {})
    best = Window.partitionBy("kind").orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, 0)
    # Every plain form stands in the examples once for each disguise.
    ways = F.element_at(F.create_map(*[F.lit(x) for k in KINDS for x in (k, len(_DISGUISES[k]))]), F.col("kind"))
    weight = F.col("times") * F.when(F.col("label") == 1, disguised / ways).otherwise(1.0)
    right = F.sum(F.when(F.col("label") == 1, F.col("weight")).otherwise(0.0)).over(best)
    held = (examples.where("held").select("kind", "label", "times", F.expr(f"transform(array(struct(features)), x -> {learned.score})[0]").alias("score"))
            .withColumn("weight", weight).withColumn("precision", right / F.sum("weight").over(best)))
    learned.thresholds = dict(held.where(F.col("precision") >= precision).groupBy("kind").agg(F.min("score")).collect())
    return learned


def _body(text: str) -> Column:
    return F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("body")


def _apart(loose: Column, fixed: Column) -> Column:
    """The loose spans that touch no fixed one."""
    def marked(spans: Column, sure: bool) -> Column:
        return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(sure).alias("sure")))

    def chosen(every: Column) -> Column:
        reach = _running(F.transform(every, lambda x: F.when(x["sure"], x["end"]).otherwise(0)), F.greatest)
        ahead = F.reverse(_running(F.reverse(F.transform(
            every, lambda x: F.when(x["sure"], x["start"]).otherwise(2**31 - 1))), F.least))
        beside = F.arrays_zip(every.alias("span"), reach.alias("reach"), ahead.alias("ahead"))
        free = F.filter(beside, lambda x: ~x["span"]["sure"] & (x["reach"] <= x["span"]["start"]) & (x["ahead"] >= x["span"]["end"]))
        return F.transform(free, lambda x: x["span"])

    return _bound(F.array_sort(F.concat(marked(loose, False), marked(fixed, True))), chosen)


def _listed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda x: F.concat_ws(":", F.lit(kind), x["start"].cast("string"), x["end"].cast("string")))


def scan_personal_data(docs: DataFrame, text: str = "text", model: PersonalDataModel | None = None) -> DataFrame:
    """``docs`` without its text, with the personal data of each row.

    ``n_email, n_ip, n_card, n_phone`` count the spans of the fixed patterns,
    ``base_sha256`` is the digest of their list and ``spans`` lists these and
    the learned ones as ``kind:start:end`` (code points, end exclusive), by kind
    and start.  Learned spans touch no fixed one, but may touch each other where
    their kinds differ.  ``model`` is learned from ``docs`` by default.  A null
    or empty text has no spans; repeated rows are judged alike.
    """
    model = learn_personal_data(docs, text) if model is None else model
    new = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    others = [c for c in docs.columns if c != text and c not in new]
    found = _fixed(docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row") if others else F.lit(None).alias("row"),
                               _body(text)))
    kinds = [k for k in KINDS if k in model.thresholds]
    found = _located(found, {k: _LOOSE[k] for k in kinds}, "loose").drop("body")
    fixed = F.flatten(F.array(*[f"fixed_{k}" for k in KINDS]))
    judged = found.withColumns({f"loose_{k}": F.transform(f"loose_{k}", lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), F.array(*_features(k, x)).alias("features"))) for k in kinds})
    found = judged.withColumns({f"loose_{k}": model.chosen(f"loose_{k}", k) for k in kinds})
    found = found.withColumns({f"loose_{k}": F.when(F.size(f"loose_{k}") > 0, _apart(F.col(f"loose_{k}"), fixed))
                               for k in kinds})
    base = {k: F.transform(f"fixed_{k}", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))) for k in KINDS}
    more = {k: F.array_sort(F.concat(base[k], F.transform(F.coalesce(f"loose_{k}", F.array().cast(_PLACES)), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"))))) if k in kinds else base[k] for k in KINDS}
    digest = F.sha2(F.concat_ws(",", F.flatten(F.array(*[_listed(k, base[k]) for k in KINDS]))), 256)
    return found.select(*[F.col(f"row.`{c}`").alias(c) for c in others],
                        *[F.size(f"fixed_{k}").cast("long").alias(f"n_{k}") for k in KINDS], digest.alias("base_sha256"),
                        F.concat_ws(",", F.flatten(F.array(*[_listed(k, more[k]) for k in KINDS]))).alias("spans"))


_PLACES = "array<struct<start:int,end:int,sure:boolean>>"


def document_personal_data(spark, root: str) -> DataFrame:
    """The personal data in every document."""
    return scan_personal_data(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
