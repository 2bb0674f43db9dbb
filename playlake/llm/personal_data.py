"""Personal data in texts: patterns find spans, weak labelers judge the doubtful ones.

Well-formed e-mail addresses, IP addresses, card and international phone numbers always count.
Looser patterns add candidates: national phone numbers, social-security numbers, spelled-out addresses and
credentials.  A pattern, a gazetteer of cue words and two context labelers vote on every
candidate; expectation maximisation estimates how far each labeler can be trusted, and a naive Bayes
classifier trained on the resulting probabilities decides which candidates are spans.

All work on texts is in DataFrame functions.  What reaches the session is one count for each
combination of votes and for each feature, both of a fixed number.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.storage import stored

#: Pattern, a quick one without which it can't match, and the test that a match must pass.  Possessive quantifiers keep
#: the matches of greedy ones here, in linear time.
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True)),
    "ip": (r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}")),
    "card": (r"[0-9](?:[ -]?[0-9])++", "[0-9]", lambda m: _digits(m).rlike(r"^[0-9]{16,19}$") & F.call_function("luhn_check", _digits(m))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", lambda m: F.length(_digits(m)).between(8, 15)),
}
CANDIDATES = {
    "national phone": (r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])", "[0-9]"),
    "social security": (r"(?<![0-9A-Za-z+.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])", "[0-9]-[0-9]"),
    "spelled email": (r"[A-Za-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++", r"[\[(]at[\])]"),
    "credential": (r"(?i)(?<![a-z])(?:password|passwd|token|api[_-]?key|secret)(?: ?[=:] ?)[\"']?[A-Za-z0-9_/+-]{8,}+[\"']?", "[=:]"),
}
#: Words before a span that speak for and against personal data.
FOR = "call|phone|tel|telephone|mobile|cell|fax|mail|email|e-mail|contact|reach|write|card|visa|ssn|security|login|user|account|password|token|key"
AGAINST = "version|page|pages|isbn|issn|item|order|figure|table|section|chapter|line|serial|part|model|example|sample"
SPAN = "struct<kind:string,start:int,end:int,votes:array<int>,features:array<string>>"
#: Stands on both sides of a match while a text is cut up; where a text holds it, the second takes its place.
MARK, OTHER = "\uFFFE", "\uFFFF"
#: Parts of a cut text whose lengths are added up together.
CHUNK = 64


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _votes(kind: str, before: Column, match: Column, after: Column) -> list[Column]:
    """One vote a labeler: 1 for personal data, -1 against, 0 for no opinion."""
    strict = r"^(?:[^0-9]*\([0-9]{3}\).*|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}|.*@.*|.*[\[(]at[\])].*|.*[=:].*[0-9].*|\+.*|[0-9. -]{7,})$"
    pattern = F.when(match.rlike(strict), 1).otherwise(-1)
    gazetteer = F.when(before.rlike(rf"(?i)\b(?:{FOR})\b[^.!?]*$"), 1).when(before.rlike(rf"(?i)\b(?:{AGAINST})\b[^.!?]*$"), -1).otherwise(0)
    border = F.when(before.rlike(r"[A-Za-z0-9/_#$=]$") | after.rlike(r"^[A-Za-z0-9/_%=]"), -1).otherwise(1)
    varied = F.when(match.rlike(r"([0-9])(?:[^0-9]*\1){5}") | match.contains("123456"), -1).when(F.lit(kind) == "credential", F.when(match.rlike(r"[0-9].*[0-9]"), 1).otherwise(-1)).otherwise(0)
    return [pattern, gazetteer, border, varied]


def _features(kind: str, before: Column, match: Column, after: Column) -> list[Column]:
    """Feature names of a span; each comes from a short closed list."""
    return [
        F.lit(f"kind {kind}"),
        F.concat(F.lit("length "), F.least(F.length(match) / 4, F.lit(12)).cast("int").cast("string")),
        F.concat(F.lit("before "), F.when(before.rlike("[=:\"']\\s*$"), "mark").when(before.rlike(r"\s$"), "space").when(before == "", "none").otherwise("text")),
        F.concat(F.lit("after "), F.when(after.rlike("^[.,;:!?)\"']"), "mark").when(after.rlike(r"^\s"), "space").when(after == "", "none").otherwise("text")),
        F.concat(F.lit("digits "), (4 * F.length(_digits(match)) / F.length(match)).cast("int").cast("string")),
        F.concat(F.lit("cue "), F.when(before.rlike(rf"(?i)\b(?:{FOR})\b[^.!?]*$"), "yes").otherwise("no")),
    ]


def find(text: Column, kind: str, pattern: str, needs: str, valid: Callable[[Column], Column]) -> Column:
    """Spans of ``pattern`` in a text, leftmost first and without overlap; those that fail ``valid`` are dropped.

    Marks go around each match and the text is cut at the marks, so that gaps and matches take turns.  Positions are in
    code points: the length of all chunks of parts before, and of the parts before within the chunk, so that the work
    stays in proportion to the text however many matches it has.
    """
    none = F.array().cast(f"array<{SPAN}>")
    total = lambda lengths: F.aggregate(lengths, F.lit(0), lambda done, n: done + n)

    def spans(parts: Column, lengths: Column, chunks: Column) -> Column:
        def span(i: Column) -> Column:
            before, match, after = F.right(F.get(parts, i - 1), F.lit(40)), F.get(parts, i), F.left(F.get(parts, i + 1), F.lit(8))
            chunk = F.floor(i / CHUNK).cast("int")
            start = F.get(chunks, chunk) + total(F.slice(lengths, chunk * CHUNK + 1, i % CHUNK))
            return F.struct(
                F.lit(kind).alias("kind"),
                start.alias("start"),
                (start + F.length(match)).alias("end"),
                F.array(*_votes(kind, before, match, after)).alias("votes"),
                F.array(*_features(kind, before, match, after)).alias("features"),
            )

        matches = F.filter(F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), lambda i: valid(F.get(parts, i)))
        return F.when(F.size(parts) > 2, F.transform(matches, span)).otherwise(none)

    def chunk_starts(lengths: Column) -> Column:
        sums = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / CHUNK).cast("int")), lambda c: total(F.slice(lengths, c * CHUNK + 1, F.lit(CHUNK))))
        return F.aggregate(sums, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    marked = F.regexp_replace(F.translate(text, MARK, OTHER), F.lit(pattern), F.lit(f"{MARK}$0{MARK}"))
    found = _with(F.split(marked, MARK, -1), lambda parts: _with(F.transform(parts, F.length), lambda lengths: _with(chunk_starts(lengths), lambda chunks: spans(parts, lengths, chunks))))
    return F.when(text.rlike(needs), found).otherwise(none)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def candidates(text: Column) -> tuple[Column, Column]:
    """Spans that always count, by kind and start, and doubtful ones."""
    sure = [find(text, kind, *rule) for kind, rule in PATTERNS.items()]
    doubtful = [find(text, kind, pattern, needs, lambda m: F.lit(True)) for kind, (pattern, needs) in CANDIDATES.items()]
    return F.concat(*sure), F.concat(*doubtful)


@dataclass
class SpanClassifier:
    """Log-odds that a span is personal data: a constant and one number for each feature."""

    prior: float
    weights: dict[str, float]

    def accepts(self, span: Column) -> Column:
        if not self.weights:
            return F.lit(False)
        table = F.create_map(*[F.lit(x) for pair in self.weights.items() for x in pair])
        return F.aggregate(span["features"], F.lit(self.prior), lambda total, name: total + F.coalesce(F.try_element_at(table, name), F.lit(0.0))) > 0


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Share of true spans, and for each labeler how likely each vote is on a true and on a false span.

    ``patterns`` counts the combinations of votes.  Starts from labelers that are right seven
    times in ten and alternates between judging the combinations and judging the labelers.
    """
    labelers = len(patterns[0][0])
    prior, table = 0.5, [{1: (0.7, 0.3), 0: (0.5, 0.5), -1: (0.3, 0.7)} for _ in range(labelers)]
    for _ in range(rounds):
        true = [probability(votes, prior, table) for votes, _ in patterns]
        yes = sum(p * n for p, (_, n) in zip(true, patterns, strict=True))
        no = sum(n for _, n in patterns) - yes
        prior = (yes + 1) / (yes + no + 2)
        for k in range(labelers):
            for vote, (a, b) in {1: (1.4, 0.6), 0: (1, 1), -1: (0.6, 1.4)}.items():
                agree = [(p * n, (1 - p) * n) for p, (votes, n) in zip(true, patterns, strict=True) if votes[k] == vote]
                table[k][vote] = ((sum(x for x, _ in agree) + a) / (yes + 3), (sum(x for _, x in agree) + b) / (no + 3))
    return prior, table


def probability(votes: tuple[int, ...], prior: float, table: list[dict[int, tuple[float, float]]]) -> float:
    """How likely a span with these votes is personal data."""
    yes, no = prior, 1 - prior
    for k, vote in enumerate(votes):
        yes, no = yes * table[k][vote][0], no * table[k][vote][1]
    return yes / (yes + no)


def train_classifier(spans: DataFrame) -> SpanClassifier:
    """Fit the classifier to the ``sure`` and ``doubtful`` spans of all documents; without spans it accepts none."""
    each = spans.select(F.explode(F.concat("sure", "doubtful")).alias("span")).select("span.votes", "span.features")
    counts = [(tuple(r.votes), r.n) for r in each.groupBy("votes").agg(F.count("*").alias("n")).collect()]
    if not counts:
        return SpanClassifier(0.0, {})
    prior, table = reliabilities(sorted(counts))
    judged = F.create_map(*[F.lit(x) for votes, _ in counts for x in (str(votes), probability(votes, prior, table))])
    true = judged[F.concat(F.lit("("), F.array_join("votes", ", "), F.lit(")"))]
    names = each.select(true.alias("p"), F.explode("features").alias("name")).groupBy("name").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    yes, no = (sum(r[k] for r in names if r.name.startswith("kind ")) for k in ("yes", "no"))
    return SpanClassifier(math.log((yes + 1) / (no + 1)), {r.name: math.log((r.yes + 1) / (yes + 2)) - math.log((r.no + 1) / (no + 2)) for r in names})


def chosen(sure: Column, doubtful: Column, classifier: SpanClassifier) -> Column:
    """All sure spans, then the doubtful ones that the classifier accepts and no sure span overlaps."""
    return F.concat(sure, F.filter(doubtful, lambda d: classifier.accepts(d) & ~F.exists(sure, lambda s: (s["start"] < d["end"]) & (d["start"] < s["end"]))))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, sure and spans of every document; spans holds the sure ones first.

    Null and empty texts have no spans.  Positions are code points, the end exclusive.
    """
    sure, doubtful = candidates(F.col(text))
    found = stored(docs.select(F.col(key).alias("key"), sure.alias("sure"), doubtful.alias("doubtful")), "personal-data")
    return found.select(F.col("key").alias(key), "sure", chosen(F.col("sure"), F.col("doubtful"), train_classifier(found)).alias("spans"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with each span of personal data replaced by its kind in brackets.

    Where spans overlap, one bracket stands for them together.  Null texts stay null.
    """
    marks = {"sure_spans_": candidates(F.col(text))[0], "doubtful_spans_": candidates(F.col(text))[1]}
    found = docs.withColumns(marks)
    sure, doubtful = map(F.col, marks)
    has = found.select(sure.alias("sure"), doubtful.alias("doubtful")).where((F.size("sure") > 0) | (F.size("doubtful") > 0))
    classifier = train_classifier(stored(has, "personal-data"))
    order = F.array_sort(F.transform(chosen(sure, doubtful, classifier), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(gap, F.concat(F.lit("["), span["kind"], F.lit("]"))))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(F.col(text), done["at"] + 1, F.length(F.col(text))))

    some = (F.size(sure) > 0) | (F.size(doubtful) > 0)
    return found.withColumn(text, F.when(some, F.aggregate(order, start, step, finish)).otherwise(F.col(text))).drop(*marks)
