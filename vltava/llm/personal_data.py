"""Personal data in texts: identifiers of a known form, and others that stand where such identifiers stand.

Identifiers of a known form are the seeds. The two words before each seed are a lexical pattern. Patterns and the
identifiers beside them form a graph that is scored in rounds: a pattern is as good as the share of its occurrences in
the whole corpus that identifiers follow, and what follows a good pattern counts as an identifier in the next round. At
the end, tokens with digits or an @ that good patterns introduce are reported too, as the kind of their pattern. Patterns
that would not be good even if every such token after them were an identifier are left out from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vltava.llm.expressions import let
from vltava.session import new_output

# The forms, with possessive repeats: none of them could match otherwise, and long runs are read once.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
ROUNDS = 3
LEAST_SEEDS = 3
LEAST_SHARE = 0.5
LISTED_PATTERNS = 1000
BROADCAST_ROWS = 500_000
BROADCAST_SPANS = 100_000
PARTS = 64
LAST_WORDS = r"(?<!\S)(?:\S++\s++)?\S++\s*+\z"
SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"


def matches(text: Column, form: str, kind: str) -> Column:
    """All matches of ``form`` from left to right, with their places in code points and the two words before them."""

    def placed(found: Column, between: Column) -> Column:
        def add(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["gap"])
            end = start + F.length(pair["value"])
            last = F.get(state["spans"], F.size(state["spans"]) - 1)
            passed = F.concat(F.coalesce(F.concat(last["before"], last["value"]), F.lit("")), pair["gap"])
            span = F.struct(
                F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                F.regexp_extract(passed, LAST_WORDS, 0).alias("before"),
            )
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.aggregate(pairs, start, add, lambda state: state["spans"])

    return let(
        F.regexp_extract_all(text, F.lit(form), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, placed(found, F.split(text, form, -1))).otherwise(F.array().cast(f"array<{SPAN}>")),
    )


def _luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""

    def add(state: Column, digit: Column) -> Column:
        value = digit.cast("int") * F.when(state["twice"], 2).otherwise(1)
        return F.struct((state["sum"] + value - F.when(value > 9, 9).otherwise(0)).alias("sum"), (~state["twice"]).alias("twice"))

    start = F.struct(F.lit(0).alias("sum"), F.lit(False).alias("twice"))
    return F.aggregate(F.split(F.reverse(digits), ""), start, add, lambda state: state["sum"] % 10 == 0)


def _valid(span: Column) -> dict[str, Column]:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    parts = F.split(span["value"], r"\.")
    return {
        "email": F.lit(True),
        "ip": F.forall(parts, lambda part: F.regexp_replace(part, "^0+", "").rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
        "card": F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(8, 15),
    }


def known_spans(text: Column) -> Column:
    """Identifiers of a known form, by kind in the order of FORMS and then by place."""

    def valid(kind: str) -> Column:
        return F.filter(matches(text, FORMS[kind], kind), lambda span: _valid(span)[kind])

    return F.concat(*map(valid, FORMS))


def _pattern(before: Column) -> Column:
    """A hash of the last two words, in lower case; null if there are fewer."""
    words = [F.regexp_extract(before, r"^(\S++)\s++(\S++)", group) for group in (1, 2)]
    return F.when(words[1] != "", F.xxhash64(F.lower(words[0]), F.lower(words[1])))


def _contexts(text: Column, among: list[int] | None = None) -> Column:
    """The hashes of all pairs of neighbouring words, made as ``_pattern`` makes them, or of those ``among`` a short list."""
    pairs = let(
        F.filter(F.split(F.lower(text), r"\s+"), lambda word: word != ""),
        lambda words: F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))),
    )
    return pairs if among is None else F.filter(pairs, lambda pair: pair.isin(among))


def _seen(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each of ``patterns`` stands in ``texts``; if they are few, only their places make rows."""
    few = [row["pattern"] for row in patterns.limit(LISTED_PATTERNS + 1).collect()]
    if len(few) <= LISTED_PATTERNS:
        return texts.select(F.explode(_contexts(F.col("text"), few)).alias("pattern")).groupBy("pattern").agg(F.count("*").alias("seen"))
    contexts = texts.select(F.explode(_contexts(F.col("text"))).alias("pattern"))
    if patterns.count() <= BROADCAST_ROWS:
        return contexts.join(F.broadcast(patterns), "pattern").groupBy("pattern").agg(F.count("*").alias("seen"))
    return contexts.groupBy("pattern").agg(F.count("*").alias("seen")).join(patterns, "pattern")


def _possible(seeds: DataFrame, unknown: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """``pattern`` and ``seen`` of the patterns with enough seeds that can still reach the least share.

    In a growing corpus, ever more pairs of common words happen to stand before a few seeds. One part in 64 of the
    texts shows most of them to be too common already; only the others are counted in all texts.
    """
    spark = texts.sparkSession
    enough = seeds.groupBy("pattern", "kind").agg(F.countDistinct("value").alias("n")).where(F.col("n") >= LEAST_SEEDS)
    followed = seeds.select("pattern").union(unknown.select("pattern")).groupBy("pattern").agg(F.count("*").alias("followed"))
    rare_enough = F.coalesce("seen", F.lit(0)) * LEAST_SHARE <= F.col("followed")
    followed.join(enough, "pattern", "left_semi").write.parquet(f"{folder}/patterns")
    patterns = spark.read.parquet(f"{folder}/patterns")
    part = texts.where(F.pmod(F.xxhash64("text"), F.lit(PARTS)) == 0)
    rare = patterns.join(_seen(part, patterns.select("pattern")), "pattern", "left").where(rare_enough)
    rare.select("pattern", "followed").write.parquet(f"{folder}/rare_patterns")
    rare = spark.read.parquet(f"{folder}/rare_patterns")
    if rare.isEmpty():
        return rare.withColumn("seen", F.lit(0).cast("long"))
    return rare.join(_seen(texts, rare.select("pattern")), "pattern").where(rare_enough)


def _discovered(marked: DataFrame, texts: DataFrame, folder: str) -> DataFrame | None:
    """``_row`` and ``more``: spans that no form covers but a good pattern introduces; None if no pattern can be good."""
    seeds = marked.select(F.explode("known").alias("s")).select("s.kind", "s.value", _pattern(F.col("s.before")).alias("pattern"))
    seeds = seeds.where("pattern is not null")
    unknown = (
        marked.select("_row", "known", F.explode("tokens").alias("s"))
        .where(~F.exists("known", lambda k: (k["start"] < F.col("s.end")) & (F.col("s.start") < k["end"])))
        .select("_row", "s", F.col("s.value").alias("value"), _pattern(F.col("s.before")).alias("pattern"))
        .where("pattern is not null")
    )
    _possible(seeds, unknown, texts, folder).select("pattern", "seen").write.parquet(f"{folder}/possible_patterns")
    seen = texts.sparkSession.read.parquet(f"{folder}/possible_patterns")
    if seen.isEmpty():
        return None
    strong = seeds.join(seen, "pattern").groupBy("pattern", "kind").agg(F.countDistinct("value").alias("n")).where(F.col("n") >= LEAST_SEEDS)
    edges = seeds.select("kind", "value", "pattern", F.lit(True).alias("seed")).union(
        unknown.join(strong, "pattern").select("kind", "value", "pattern", F.lit(False))
    )
    edges = edges.groupBy("kind", "value", "pattern").agg(F.max("seed").alias("seed"), F.count("*").alias("n")).join(seen, "pattern")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("kind", "pattern").agg((F.sum(F.col("n") * F.col("score")) / F.first("seen")).alias("share"))
        values = (
            edges.join(patterns, ["kind", "pattern"])
            .groupBy("kind", "value")
            .agg(F.greatest(F.max(F.col("seed").cast("double")), F.max("share")).alias("score"))
        )
        scored = edges.join(values, ["kind", "value"])
    good = patterns.where(F.col("share") >= LEAST_SHARE).groupBy("pattern").agg(F.max_by("kind", F.struct("share", "kind")).alias("kind"))
    return (
        unknown.join(good, "pattern")
        .groupBy("_row")
        .agg(F.collect_list(F.struct("kind", "s.start", "s.end", "s.value", "s.before")).alias("more"))
    )


def personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text", into: str = "personal") -> DataFrame:
    """``documents`` with the struct ``into``: ``known``, the identifiers of a known form, and ``spans``, these and the discovered ones.

    Both are arrays of kind, start, end (in code points, end exclusive), value and the words before it, by kind in the
    order of FORMS and then by place. Null texts have none. Choose a name for ``into`` that ``documents`` lacks.
    """
    if into in documents.columns:
        raise ValueError(f"the table has a column {into} already")
    spark = documents.sparkSession
    value = F.coalesce(F.col(text), F.lit(""))
    row = F.xxhash64(F.col(key), F.col(text))
    known = known_spans(value)
    folder = new_output(spark, "personal_data")
    tokens = F.when(value.rlike("[0-9@]"), matches(value, TOKEN, "")).otherwise(F.array().cast(f"array<{SPAN}>"))
    marked = documents.select(row.alias("_row"), known.alias("known"), tokens.alias("tokens"))
    marked.where((F.size("known") > 0) | (F.size("tokens") > 0)).write.parquet(f"{folder}/marked")
    more = _discovered(spark.read.parquet(f"{folder}/marked").distinct(), documents.select(value.alias("text")), folder)
    if more is None:
        return documents.withColumn(into, let(known, lambda spans: F.struct(spans.alias("known"), spans.alias("spans"))))
    more.write.parquet(f"{folder}/discovered")
    more = spark.read.parquet(f"{folder}/discovered")
    if more.agg(F.coalesce(F.sum(F.size("more")), F.lit(0))).first()[0] <= BROADCAST_SPANS:
        more = F.broadcast(more)
    order = {kind: i for i, kind in enumerate(FORMS)}
    place = F.create_map(*(F.lit(x) for item in order.items() for x in item))

    def ordered(known: Column) -> Column:
        spans = F.concat(known, F.coalesce(more["more"], F.array().cast(f"array<{SPAN}>")))
        keyed = F.array_sort(F.transform(spans, lambda s: F.struct(place[s["kind"]].alias("o"), s["start"].alias("at"), s.alias("span"))))
        return F.struct(known.alias("known"), F.transform(keyed, lambda o: o["span"]).alias("spans"))

    return documents.join(more, row == more["_row"], "left").select(documents["*"], let(known, ordered).alias(into))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first hides what it covers."""

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        name = F.when(span["start"] >= state["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], F.array(gap, name)).alias("parts"))

    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = let(
        F.aggregate(by_place, start, add),
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")
