"""Personal data in texts: strict patterns, and further spans chosen by boosted trees.

Strict patterns for mail addresses, IP addresses, payment cards and phone
numbers give the base spans, which always stay. Wider generators propose
overlapping candidates of any format, and gradient-boosted trees judge those
that touch no base span by their format and by what stands around them.

The trees learn what the strict patterns can't read. Each strict span of the
texts is rewritten in ways that the patterns miss (a phone number
without ``+``, a card number in dotted groups), which are the positive cases,
and in ways that only look alike (dates, versions, prices, wrong check digits).
These and the texts' own candidates of other shapes are the negative cases. The threshold is the lowest at which held-out cases are right 98 times in 100.
All texts take part. Cases with equal features are counted first, so the trees
are fitted on one weighted row for each format that occurs.

Judging is a column expression over one scan: the fitted trees become nested
conditions, so neither Python on the executors nor a shuffle is needed for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import documents, stored

#: Possessive and anchored forms of the patterns: same leftmost matches, in linear time and constant stack.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "email": r"(?:\G|(?<![^\s<>()\[\],;:@]))[^\s<>()\[\],;:@]++@[^\s<>()\[\],;:@]++",
    "number": r"(?<![A-Za-z0-9_])[+(]?+[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+",
}
#: What a text with a valid span holds at least; others are not searched for that kind.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]", "number": r"[0-9](?:[\x20().-]{0,2}+[0-9]){6}"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
CONTEXT_CHARS = 24
PRECISION = 0.98
TREES, DEPTH = 16, 4
#: Digits or texts of strict spans, rewritten: pattern, and replacements that are personal data and ones that are not.
PHONE_FORMS = [
    ("^(...)(...)(....)$", ["($1) $2-$3", "$1-$2-$3", "$1.$2.$3", "$1 $2 $3", "0$1 $2$3", "0$1-$2$3"], ["$1$2$3", "$1$2.$3"]),
    ("^(.)(.)(.)(.)(..)(....)$", [], ["202$1-0$2-1$3", "202$1-0$2-1$3 1$4", "1$1.0$2.202$3", "$1.$2$3.$4", "$1.$2.$3-$4", "20$1.$2.$5", "$1$2-$3$4", "$1.$2$3$4"]),
    ("^(.)(...)(...)(...)$", [], ["$1.$2.$3.$4", "$1.$2.$3", "$2.$3", "978-$1-$2-$3"]),
]
CARD_GROUPS = [".", "  ", "- "]
_SPAN = "array<struct<start:int,end:int,kind:string,value:string>>"


def _found(text: Column, pattern: str, kind: str) -> Column:
    """Every match with its place in code points: the lengths of the texts between matches add up to it."""
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(F.filter(pairs, lambda x: x["hit"].isNotNull()), zero, add, lambda done: done["spans"])


def _searched(text: Column, pattern: str, kind: str) -> Column:
    holds = text.contains(NEEDS[kind]) if kind == "email" else text.rlike(NEEDS[kind])
    return F.when(holds, _found(text, pattern, kind)).otherwise(F.array().cast(_SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def add(total: Column, k: Column) -> Column:
        digit = digits.substr(F.length(digits) - k, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(f"^{_BYTE}(?:\\.{_BYTE}){{3}}$"),
        "card": F.when(size.between(14, 19), passes_luhn(_digits(value))).otherwise(False),
        "phone": size.between(10, 15),
    }[kind]


def _test(kind: str) -> Callable[[Column], Column]:
    return lambda span: _holds(kind, span["value"])


def _of(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _count(value: Column, pattern: str) -> Column:
    return (F.length(value) - F.length(F.regexp_replace(value, pattern, ""))).cast("double")


def _features(span: Column) -> list[Column]:
    value, before = span["value"], span["before"]
    return [
        F.length(value).cast("double"),
        F.when(F.length(_digits(value)).between(14, 19), passes_luhn(_digits(value)).cast("double")).otherwise(-1.0),
        span["after"].rlike("^[A-Za-z0-9_]").cast("double"),
        *(_count(value, p) for p in ("[0-9]", "[.]", "-", " ", "[()]", "[+]", "@", "[^\\x00-\\x7F]")),
        F.length(F.regexp_extract(value, "^[+(]*([0-9]*)", 1)).cast("double"),
        F.length(F.regexp_extract(value, "([0-9]*)$", 1)).cast("double"),
        *(before.rlike(p).cast("double") for p in ("(?i)mail|contact|write|@", "(?i)tel|phone|call|fax|mobil", "(?i)card|visa|pay|iban|account", "(?i)\\bip\\b|host|server|addr", "[A-Za-z0-9_=\"'/]$", "[=:]\\s*[\"']?$")),
    ]


def with_base_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and ``base``, the spans of the strict patterns by start and then kind."""
    order = F.create_map(*(F.lit(x) for k, kind in enumerate(BASE) for x in (kind, k)))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    for kind, pattern in BASE.items():
        out = out.withColumn(kind, F.filter(_searched(F.col("text"), pattern, kind), _test(kind)))
    key: Callable[[Column], Column] = lambda x: F.struct(x["start"], order[x["kind"]].alias("order"), x["end"], x["kind"], x["value"])
    base = F.array_sort(F.transform(F.concat(*BASE), key))
    return out.select("doc_id", "text", base.alias("base"))


def _in_context(text: Column, x: Column) -> list[Column]:
    first = F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0))
    around = text.substr(first + 1, x["end"] - first + 1)
    before = x["start"] - first
    return [
        x["start"], x["end"], x["kind"], x["value"],
        around.substr(F.lit(1), before).alias("before"),
        around.substr(before + F.length(x["value"]) + 1, F.lit(1)).alias("after"),
    ]


def with_candidates(found: DataFrame) -> DataFrame:
    """Add ``candidates``: spans of the generators that touch no base span, with the text before and after each.

    Numbers have at least seven digits, the length of a local phone number. Those inside a word, such as a hexadecimal key, are left out.
    """
    wide = F.concat(*(_searched(F.col("text"), pattern, kind) for kind, pattern in GENERATORS.items()))
    free: Callable[[Column], Column] = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    placed = F.transform(F.filter(wide, free), lambda x: F.struct(*_in_context(F.col("text"), x)))
    return found.withColumn("candidates", F.filter(placed, lambda x: ~x["after"].rlike("^[A-Za-z0-9_]")))


def rewritten(kind: Column, value: Column) -> Column:
    """A strict span in forms that the strict patterns miss (``label`` 1), and look-alikes of the same characters (``label`` 0)."""

    def forms(label: int, *values: Column) -> Column:
        return F.array(*(F.struct(v.alias("value"), F.lit(float(label)).alias("label")) for v in values))

    digits = _digits(value)
    local = F.right(digits, F.lit(10))
    phone = [forms(1, F.regexp_replace(value, "^[+]", "")), forms(0, digits)]
    for pattern, right, wrong in PHONE_FORMS:
        phone += [forms(label, *(F.regexp_replace(local, pattern, form) for form in some)) for label, some in ((1, right), (0, wrong)) if some]
    # One more in the last place, and the check digit is wrong.
    spoilt = F.concat(digits.substr(F.lit(1), F.length(digits) - 1), ((F.right(digits, F.lit(1)).cast("int") + 1) % 10).cast("string"))
    card = [forms(label, *(F.regexp_replace(d, "(.{4})(?=.)", "$1" + gap) for gap in CARD_GROUPS)) for label, d in ((1, digits), (0, spoilt))]
    mail = [forms(1, F.regexp_replace(value, "@(.)", "@$1ü")), forms(0, F.regexp_replace(value, "@([A-Za-z0-9-]*).*$", "@$1"))]
    # A phone number that is nothing but digits looks like any other number.
    phones = F.filter(F.concat(*phone), lambda x: (x["label"] == 0) | x["value"].rlike("[^0-9]"))
    return F.when(kind == "phone", phones).when(kind == "card", F.concat(*card, forms(0, spoilt))).when(kind == "email", F.concat(*mail)).otherwise(forms(0, F.concat(F.lit("99"), value)))


def with_context(found: DataFrame) -> DataFrame:
    """``doc_id``, ``strict`` (the base spans with the text around them) and ``candidates`` of the texts that have any."""
    strict = F.transform("base", lambda b: F.struct(*_in_context(F.col("text"), b)))
    return found.where((F.size("base") > 0) | (F.size("candidates") > 0)).select("doc_id", strict.alias("strict"), "candidates")


def training_cases(found: DataFrame) -> DataFrame:
    """``doc_id``, ``x`` (a candidate) and ``label`` from strict spans and candidates, as :func:`with_context` gives them.

    Whether a candidate of the texts is personal data isn't known if it has the
    shape of a positive case, so it is no negative case then.
    """
    own = found.select("doc_id", F.explode("candidates").alias("x"), F.lit(0.0).alias("label"))
    strict = found.select("doc_id", F.explode("strict").alias("b"))
    forms = strict.select("doc_id", "b", F.explode(rewritten(F.col("b.kind"), F.col("b.value"))).alias("form"))
    wide = F.when(F.col("b.kind") == "email", "email").otherwise("number").alias("kind")
    x = F.struct("b.start", "b.end", wide, F.col("form.value").alias("value"), "b.before", "b.after")
    cases = forms.select("doc_id", x.alias("x"), F.col("form.label").alias("label"))
    shape = F.regexp_replace("x.value", "[0-9]", "9").alias("shape")
    unclear = cases.where("label = 1").select(shape).distinct()
    return own.select("*", shape).join(unclear, "shape", "left_anti").drop("shape").unionByName(cases)


def _condition(node, features: list[Column]) -> Column:
    """A fitted tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    left, right = _condition(node.leftChild(), features), _condition(node.rightChild(), features)
    return F.when(features[split.featureIndex()] <= float(split.threshold()), left).otherwise(right)


def counted_cases(docs: DataFrame) -> DataFrame:
    """The cases of all texts: ``held`` (kept back for the threshold), ``label``, a column for each feature, and ``weight``, how many cases are alike."""
    spans = training_cases(stored(with_context(with_candidates(with_base_spans(docs))), "spans"))
    features = [f.alias(f"f{k}") for k, f in enumerate(_features(F.col("x")))]
    rows = spans.select((F.xxhash64("doc_id") % 3 == 0).alias("held"), "label", *features)
    return rows.groupBy(*rows.columns).agg(F.count("*").cast("double").alias("weight"))


def fit_candidates(docs: DataFrame, seed: int = 5) -> Callable[[Column], Column] | None:
    """Train the trees on all texts; returns the test for a candidate's features, or None if nothing can be learnt."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    rows = stored(counted_cases(docs), "cases")
    names = [n for n in rows.columns if n not in ("held", "label", "weight")]
    if rows.where("not held").select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=seed, weightCol="weight").fit(vectors.where("not held"))
    trees = [(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, model.treeWeights, strict=True)]

    def margin(values: list[Column]) -> Column:
        total = F.lit(0.0)
        for root, weight in trees:
            total = total + F.lit(float(weight)) * _condition(root, values)
        return total

    scored = rows.where("held").select(margin([F.col(n) for n in names]).alias("margin"), "label", "weight")
    levels = scored.groupBy("margin").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")).orderBy(F.desc("margin")).collect()
    right, seen, threshold = 0.0, 0, None
    for row in levels:  # at most one row for each combination of leaves
        right, seen = right + row["right"], seen + row["all"]
        if right >= PRECISION * seen:
            threshold = row["margin"]
    if threshold is None:
        return None
    return lambda values: margin([values[k] for k in range(len(names))]) >= max(threshold, 1e-9)


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text.

    Returns one row for each row of ``docs``: ``doc_id``, ``base`` and
    ``added``, arrays of ``start``, ``end`` (code points, end exclusive),
    ``kind`` and ``value``. Null and empty texts have none. A wide number that
    is added is called ``phone`` or, from 14 digits on, ``card``.
    """
    chosen = fit_candidates(docs)
    found = with_base_spans(docs)
    if chosen is None:
        return found.select("doc_id", "base", F.array().cast(_SPAN).alias("added"))
    kind: Callable[[Column], Column] = lambda x: F.when(x["kind"] == "email", "email").when(_count(x["value"], "[0-9]") >= 14, "card").otherwise("phone")
    # The features are worked out once for each candidate, not at every branch of a tree.
    judged = F.transform("candidates", lambda x: F.struct(x["start"], x["end"], kind(x).alias("kind"), x["value"], F.array(*_features(x)).alias("features")))
    added = F.transform(F.filter(judged, lambda x: chosen(x["features"])), lambda x: F.struct(x["start"], x["end"], x["kind"], x["value"]))
    return with_candidates(found).select("doc_id", "base", added.cast(_SPAN).alias("added"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document of the corpus."""
    found = personal_data(documents(spark, base_dir).select("doc_id", "text"))
    order = F.create_map(*(F.lit(x) for k, kind in enumerate(BASE) for x in (kind, k)))
    both = F.concat(F.transform("base", lambda x: F.struct(x["start"], x["end"], x["kind"])), F.transform("added", lambda x: F.struct(x["start"], x["end"], x["kind"])))
    every = F.array_sort(F.transform(both, lambda x: F.struct(x["start"], order[x["kind"]].alias("order"), x["end"], x["kind"])))
    counts = [F.size(F.filter("base", _of(kind))).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), _listed(every).alias("spans"))
