"""Personal data in texts, and terms that would give it away.

Patterns find e-mail and IP addresses, card and phone numbers.  Removing them isn't
enough where other words point to the same person or account.  So the corpus is asked
how much each term tells about each protected value: their pointwise mutual information
over documents, as a share of the information in the value itself.  Terms above the
threshold are replaced by a more general form if that tells little enough, or removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from croplens.llm.staging import broadcast_if_small, staged

KINDS = ("email", "ip", "card", "phone")
_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Share of a value's information that a term may disclose.
DISCLOSURE = 0.95
#: Different texts in which a term must stand together with a value to count as evidence.
EVIDENCE = 3
#: Leading characters that a generalised term keeps.
STEM = 4


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From '@' to '@', so that long runs of letters are read once."""
    end = 0
    while (at := text.find("@", end)) >= 0:
        begin = at
        while begin > end and _MAILBOX.match(text, begin - 1, begin):
            begin -= 1
        domain = _DOMAIN.match(text, at + 1)
        if begin < at and domain:
            yield begin, domain.end()
            end = domain.end()
        else:
            # What stands before this sign can't be part of a later address.
            end = at + 1


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all personal data in ``text``, in order."""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{(*KINDS, 'term')[kind]}:{start}:{end}" for start, kind, end in spans)


@F.arrow_udf(StringType())
def _without_personal_data(text: pa.Array) -> pa.Array:
    out = []
    for body in text.to_pylist():
        keep, at = [], 0
        for start, _, end in base_spans(body or ""):
            keep.append(body[at:max(start, at)])
            at = max(at, end)
        out.append(" ".join([*keep, (body or "")[at:]]))
    return pa.array(out, pa.string())


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, key, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), batch["text"], strict=True):
            text = text.as_py() or ""
            spans = base_spans(text)
            counts = [sum(kind == k for _, kind, _ in spans) for k in range(len(KINDS))]
            values = {f"{KINDS[kind]}:{re.sub(r'[ ().-]', '', text[a:b]) if kind > 1 else text[a:b].lower()}" for a, kind, b in spans}
            rows.append((doc_id, key, *counts, _joined(spans), sorted(values)))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int64()] * 6 + [pa.string(), pa.list_(pa.string())], strict=True)],
                ["doc_id", "text_key", *(f"n_{k}" for k in KINDS), "base_spans", "values"])


def _terms(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_TERMS))


def disclosing_terms(documents: DataFrame, mentions: DataFrame) -> DataFrame:
    """(term, general): terms that tell too much about a protected value.

    ``mentions`` has doc_id, value and text_key, the hash of the text with the value.  Terms
    count wherever they stand in that text, outside personal data.  With p the share
    of documents, a term discloses log(p(term, value) / p(term) p(value)) of the value's
    -log p(value).  ``general`` is the term's stem if all terms with it together stay below
    the threshold, else NULL: the term has to go."""
    # Equal texts are read once and count as one piece of evidence.
    evidence = mentions.groupBy("value", "text_key").agg(F.countDistinct("doc_id").alias("copies"), F.min("doc_id").alias("doc_id"))
    often = evidence.groupBy("value").agg(F.count("*").alias("texts")).where(F.col("texts") >= EVIDENCE).select("value")
    evidence = broadcast_if_small(staged(evidence.join(often, "value", "left_semi"), "texts-with-values"))
    together = (documents.withColumn("text_key", F.xxhash64("text")).join(evidence, ["doc_id", "text_key"])
                .select("value", "text_key", "copies", F.explode(_terms(_without_personal_data("text"))).alias("term")).where("term <> ''").distinct())
    pairs = staged(together.groupBy("value", "term").agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
                   .where(F.col("texts") >= EVIDENCE).withColumn("stem", F.substring("term", 1, STEM)), "terms-with-values")
    stems = broadcast_if_small(pairs.select("stem").distinct())
    occurrences = documents.select(F.explode(_terms(F.col("text"))).alias("term")).withColumn("stem", F.substring("term", 1, STEM))
    frequency = staged(occurrences.join(stems, "stem").groupBy("stem", "term").agg(F.count("*").alias("n")), "term-documents")
    values = mentions.groupBy("value").agg(F.countDistinct("doc_id").alias("n_value"))
    total = documents.count()

    def disclosed(together: Column, n: Column) -> Column:
        information = F.log(F.lit(float(total)) / F.col("n_value"))
        return F.when(information > 0, F.log(together * total / (n * F.col("n_value"))) / information).otherwise(0.0)

    classes = (pairs.groupBy("value", "stem").agg(F.sum("together").alias("stem_together"))
               .join(frequency.groupBy("stem").agg(F.sum("n").alias("stem_n")), "stem"))
    measured = pairs.join(frequency, ["stem", "term"]).join(values, "value").join(classes, ["value", "stem"])
    return (measured.where(disclosed(F.col("together"), F.col("n")) >= DISCLOSURE)
            .groupBy("term", "stem").agg(F.max(disclosed(F.col("stem_together"), F.col("stem_n"))).alias("by_stem"))
            .select("term", F.when(F.col("by_stem") < DISCLOSURE, F.concat("stem", F.lit("*"))).alias("general")))


@F.arrow_udf(StringType())
def _with_terms(text: pa.Array, terms: pa.Array) -> pa.Array:
    """Base spans and those of the given terms outside them."""
    out = []
    for body, wanted in zip(text, terms.to_pylist(), strict=True):
        body, wanted = body.as_py() or "", set(wanted)
        spans = base_spans(body)
        at, extra = 0, []
        for m in _TERM.finditer(body):
            while at < len(spans) and spans[at][2] <= m.start():
                at += 1
            if m[0].lower() in wanted and not any(a < m.end() and m.start() < b for a, _, b in spans[at:at + len(KINDS)]):
                extra.append((m.start(), len(KINDS), m.end()))
        out.append(_joined(sorted(spans + extra)))
    return pa.array(out, pa.string())


def find_private_data(documents: DataFrame) -> DataFrame:
    """Personal data and disclosing terms in each of ``documents`` (doc_id, text).

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_spans (``kind:start:end`` of the
    personal data, comma-joined, in code points), spans (the same with disclosing terms as
    kind ``term``) and general (what to write for a term; one that isn't there is to be
    removed).  NULL texts count as empty.  doc_id should be unique; rows that repeat one
    share their terms."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = ", ".join(["doc_id long", "text_key long", *(f"n_{k} long" for k in KINDS), "base_spans string", "values array<string>"])
    keyed = texts.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = staged(keyed.mapInArrow(_scan, schema), "private-data")
    mentions = found.select("doc_id", "text_key", F.explode("values").alias("value"))
    terms = broadcast_if_small(staged(disclosing_terms(texts, mentions), "disclosing-terms"))
    named = (texts.select("doc_id", F.explode(_terms(F.col("text"))).alias("term")).join(terms, "term")
             .groupBy(F.col("doc_id").alias("named_id")).agg(
                 F.collect_set("term").alias("terms"), F.map_from_entries(F.collect_set(F.when(F.col("general").isNotNull(), F.struct("term", "general")))).alias("general")))
    named = broadcast_if_small(staged(named, "documents-with-terms"))
    with_terms = (texts.join(named, F.col("doc_id") == F.col("named_id"))
                  .select("named_id", "general", _with_terms("text", "terms").alias("all_spans")).dropDuplicates(["named_id"]))
    return (found.join(with_terms, F.col("doc_id") == F.col("named_id"), "left")
            .select("doc_id", *(f"n_{k}" for k in KINDS), "base_spans", F.coalesce("all_spans", "base_spans").alias("spans"), "general"))


def redact(text: str | None, spans: str, general: dict[str, str] | None = None) -> str:
    """``text`` with each span replaced by its kind in brackets, or by the general form."""
    out, at, text = [], 0, text or ""
    for kind, start, end in (span.split(":") for span in spans.split(",") if span):
        start, end = int(start), int(end)
        if start >= at:
            out += [text[at:start], (general or {}).get(text[start:end].lower(), f"[{kind}]")]
            at = end
    return "".join([*out, text[at:]])
