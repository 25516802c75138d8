"""Personal data in texts: exact formats, and weaker candidates judged by labelers that vote.

E-mail and IP addresses, payment cards and international phone numbers follow strict
formats and always count. Looser candidates (local phone numbers, written-out e-mail
addresses, identity numbers, titled names) are ambiguous. For those, labelers for format,
known words and context vote yes, no or nothing. Expectation-maximisation over
the votes of the whole corpus estimates how reliable each labeler is, and the probabilities
that it gives train the classifier that accepts or drops a span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketindex.llm.storage import saved, unused_name

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "local_phone", "written_email", "identity_number", "person")
SPAN = "struct<kind:int,start:int,end:int,votes:int>"
LABELERS = 4

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# One quick pass finds the stretches that can hold an address, card or local phone number.
_FIGURES = re.compile(r"[0-9][0-9 ().-]{5,}")
# No match can start inside a run of digits, so the lookbehinds only save time on long ones.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: For each kind, texts that every match holds one of (none: it lies in a stretch of figures), and the pattern.
_CANDIDATES = {
    4: ((), re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![\w-])")),
    5: ((" at ", "(at)", "[at]"), re.compile(r"\b[A-Za-z0-9][\w+-]{0,40}(?: ?\(at\) ?| ?\[at\] ?| at )[\w-]{1,60}(?:(?: dot |\.| ?\[dot\] ?| ?\(dot\) ?)[a-z]{2,10}){1,3}\b")),
    6: (("-",), re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")),
    7: (("Mr", "Ms", "Dr", "Prof"), re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof)\.? [A-Z][a-z]+(?: [A-Z][a-z]+)?")),
}
#: Formats that make a candidate more likely, by kind.
_STRICT = {4: re.compile(r"\([2-9]|[2-9][0-9]{2}[-.]"), 5: re.compile(r".*(?:\(at\)|\[at\]).*|.* dot [a-z]{2,4}$"),
           6: re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"), 7: re.compile(r"\w+\.? \w+ \w+")}
#: Common given names, mail hosts and top-level domains.
KNOWN_WORDS = frozenset("""james mary robert patricia john jennifer michael linda david elizabeth william barbara richard susan
joseph jessica thomas sarah charles karen anna maria peter paul hans marie jean pierre carlos juan jose sofia laura julia
gmail yahoo hotmail outlook gmx web com org net edu de fr es uk""".split())
#: Words before a span that announce personal data, and those that announce other numbers.
_ANNOUNCES = re.compile(r"\b(?:phone|tel|telephone|call|mobile|fax|contact|e-?mail|mail|write to|ssn|social security|passport|patient|signed|dear)\b", re.I)
_DENIES = re.compile(r"\b(?:isbn|issn|order|invoice|version|item|part|model|ref|page|section|figure|table|example)\b|[=#$%&]\s*$", re.I)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the strict formats as start, kind, end: leftmost, not overlapping within a kind."""
    spans = []
    past, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        past = domain.end() if domain else at + 1
        if domain:
            spans.append((start, 0, past))
        at = text.find("@", past)
    figures = [m.span() for m in _FIGURES.finditer(text)]
    for m in (m for zone in figures for m in _IP.finditer(text, *zone)):
        if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in (m for zone in figures for m in _CARD.finditer(text, *zone)):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c in "0123456789" for c in m[0]) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def candidate_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Weaker candidates that overlap nothing taken: start, kind, end and the labelers' votes as digits to base 3."""
    spans = []
    for kind, (hints, pattern) in _CANDIDATES.items():
        if hints:
            found = pattern.finditer(text) if any(hint in text for hint in hints) else ()
        else:
            found = (m for zone in _FIGURES.finditer(text) for m in pattern.finditer(text, max(0, zone.start() - 1), zone.end() + 1))
        for m in found:
            if not any(start < m.end() and m.start() < end for start, _, end in taken):
                spans.append((m.start(), kind, m.end(), _votes(text, kind, m)))
    return spans


def _votes(text: str, kind: int, m: re.Match) -> int:
    """Votes for format, known words, context before and the signs around: 0 none, 1 no, 2 yes."""
    before = text[max(0, m.start() - 40): m.start()]
    words = re.findall(r"[a-z]+", m[0].lower())
    votes = (2 if _STRICT[kind].match(m[0]) else 1,
             2 if KNOWN_WORDS.intersection(words) else 1 if words else 0,
             2 if _ANNOUNCES.search(before) else 1 if _DENIES.search(before) else 0,
             1 if re.search(r"[0-9][ .,-]?$", before) or re.match(r"[ .,-]?[0-9]", text[m.end(): m.end() + 2]) else 0)
    return sum(vote * 3**i for i, vote in enumerate(votes))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("kind", "start", "end", "votes")
    kind = pa.list_(pa.struct([(name, pa.int32()) for name in names]))
    for batch in batches:
        out = []
        for value in batch.column(1):
            text = value.as_py() or ""
            base = base_spans(text)
            spans = [(start, kind, end, -1) for start, kind, end in base] + candidate_spans(text, base)
            out.append([dict(zip(names, (kind, start, end, votes), strict=True)) for start, kind, end, votes in sorted(spans)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], names=["id", "spans"])


def accepted_votes(counts: dict[tuple[int, int], int], rounds: int = 50, threshold: float = 0.5) -> list[int]:
    """Which combinations ``100 * kind + votes`` the final classifier accepts, given how often each occurs.

    Expectation-maximisation starts from labelers that are right four times in five. A logistic
    regression on votes and kind then learns its probabilities, weighted by count.
    """
    if not counts:
        return []
    keys = list(counts)
    weight = np.array([counts[k] for k in keys], float)
    votes = np.array([[v // 3**i % 3 for i in range(LABELERS)] for _, v in keys])
    kind = np.array([k for k, _ in keys])
    told = np.eye(3)[votes]
    # table[c, i, v]: how likely labeler i votes v on spans of class c; a pseudo-count keeps it near the start.
    start = np.array([[[0.2, 0.64, 0.16]] * LABELERS, [[0.2, 0.16, 0.64]] * LABELERS])
    table, prior = start, np.full(len(KINDS), 0.5)
    for _ in range(rounds):
        log = np.einsum("niv,civ->nc", told, np.log(table)) + np.log(np.stack((1 - prior[kind], prior[kind]), 1))
        share = np.exp(log - log.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
        table = np.einsum("n,nc,niv->civ", weight, share, told) + 20 * start
        table /= table.sum(2, keepdims=True)
        for k in set(kind.tolist()):
            mine = kind == k
            prior[k] = (weight[mine] @ share[mine, 1] + 10) / (weight[mine].sum() + 20)
    x = np.concatenate((told.reshape(len(keys), -1), np.eye(len(KINDS))[kind]), axis=1)
    w = np.zeros(x.shape[1])
    for _ in range(500):
        w -= 2 * (x.T @ ((weight / weight.sum()) * (1 / (1 + np.exp(-x @ w)) - share[:, 1])) + 1e-4 * w)
    sure = 1 / (1 + np.exp(-x @ w)) > threshold
    return [100 * k + v for (k, v), yes in zip(keys, sure, strict=True) if yes]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``spans``, an array of ``kind`` (a position in ``KINDS``), ``start``, ``end`` and ``votes``.

    Positions are code points, ends exclusive, order is by start and kind. ``votes`` is -1 for strict formats. Null and
    empty texts have no spans.
    """
    found = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_spans, f"id long, spans array<{SPAN}>"))
    counts = found.select(F.inline("spans")).filter("votes >= 0").groupBy("kind", "votes").count().collect()
    accepted = accepted_votes({(row["kind"], row["votes"]): row["count"] for row in counts})

    def sure(span: Column) -> Column:
        return (span["votes"] < 0) | (span["kind"] * 100 + span["votes"]).isin(accepted)
    return found.select(F.col("id").alias(id_col), F.filter("spans", sure).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    found = unused_name(docs, "spans")
    spans = find_personal_data(docs, id_col, text_col).groupBy(id_col).agg(F.first("spans").alias(found))
    names = F.array(*map(F.lit, KINDS))
    text = F.col(text_col)
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("past"))
    joined = F.aggregate(found, start, lambda a, s: F.when(s["start"] < a["past"], a).otherwise(F.struct(
        F.concat(a["done"], F.substring(text, a["past"] + 1, s["start"] - a["past"]), F.lit("<"), F.get(names, s["kind"]), F.lit(">")).alias("done"),
        s["end"].alias("past"))), lambda a: F.concat(a["done"], F.substring(text, a["past"] + 1, F.length(text))))
    return docs.join(spans, id_col, "left").withColumn(text_col, F.when(F.size(found) > 0, joined).otherwise(text)).select(docs.columns)
