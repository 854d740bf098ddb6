"""Find personal data, and the words that would still give it away once it is masked.

E-mail addresses, IP addresses, card numbers and phone numbers have a form
of their own. Words have none, but a name that stands beside the same
address wherever it occurs reveals it. How strongly a word reveals an
entity is measured over the whole corpus: the information that they share,
as a part of the information that the entity holds. A word that reveals an entity is then marked wherever it stands,
also far from the entity and in texts without it.
"""

from __future__ import annotations

import hashlib
import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.shared import attach, bound_text_batches, hot_threshold, keep, text_or_empty

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
#: An address is a name of these characters, "@" and a domain.
EMAIL_NAME = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
#: Starts at the first of several digits only, so that a long number is read once.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words on either side of an entity that count as its context.
CONTEXT_WORDS = 8
WORD = re.compile(r"[^\W\d_]{3,}")
#: Share of an entity's information from which a word is generalised, and from which it is removed.
GENERALISE_FROM = 0.7
REMOVE_FROM = 0.9
#: Different texts in which a word must stand beside an entity to count as evidence; one is enough for a word that the entity itself contains.
LEAST_TEXTS = 2
#: Bits for each hash in a table that tells tasks which hashes may be in a set, and bits of the largest table. They change the speed alone.
BITS_PER_HASH = 1024
MOST_BITS = 1 << 28
#: Values in one bitmap of Spark's bitmap functions.
BITMAP_BITS = 32768


def luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of all e-mail addresses, each "@" looked at once."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        name = len(before) - len(before.rstrip(EMAIL_NAME))
        domain = EMAIL_DOMAIN.match(text, at + 1) if name else None
        if domain:
            yield at - name, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def spans(text: str) -> list[tuple[int, int, int]]:
    """Personal data in `text` as (number of the kind, start, end)."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = only_digits(m.group()) if m.end() - m.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(only_digits(m.group())) <= 15]
    return found


def plain_words(text: str, found: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """The words of `text` that no span in `found` touches."""
    borders = sorted((start, end) for _, start, end in found)
    reach = at = 0
    for word in WORD.finditer(text):
        while at < len(borders) and borders[at][0] < word.end():
            reach = max(reach, borders[at][1])
            at += 1
        if reach <= word.start():
            yield word


def contexts(text: str, found: list[tuple[int, int, int]]) -> list[dict]:
    """The words around each entity, both as hashes."""
    if not found:
        return []
    result = []
    words = [(m.start(), m.end(), m.group().lower()) for m in plain_words(text, found)]
    starts = [start for start, _, _ in words]
    reach = 16 * CONTEXT_WORDS
    for _, start, end in found:
        before, after = bisect_left(starts, start), bisect_left(starts, end)
        near = words[max(0, before - CONTEXT_WORDS) : before] + words[after : after + CONTEXT_WORDS]
        plain = [word for first, last, word in near if first >= start - reach and last <= end + reach]
        entity = text[start:end].lower()
        result.append({"entity": signed_hash(entity), "words": [{"word": signed_hash(word), "named": word in entity} for word in plain]})
    return result


def signed_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


FOUND = pa.struct(
    [*((f"n_{kind}", pa.int64()) for kind in KINDS), ("base_sha256", pa.string()), ("base", pa.string())]
    + [("contexts", pa.list_(pa.struct([("entity", pa.int64()), ("words", pa.list_(pa.struct([("word", pa.int64()), ("named", pa.bool_())])))])))]
)
FOUND_SQL = (
    "struct<n_email: bigint, n_ip: bigint, n_card: bigint, n_phone: bigint, base_sha256: string, base: string, "
    "contexts: array<struct<entity: bigint, words: array<struct<word: bigint, named: boolean>>>>>"
)


def describe(text: str) -> dict:
    found = spans(text)
    base = ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in found)
    counts = {f"n_{name}": sum(kind == i for kind, _, _ in found) for i, name in enumerate(KINDS)}
    return counts | {"base_sha256": hashlib.sha256(base.encode()).hexdigest(), "base": base, "contexts": contexts(text, found)}


def bits_of(hashes: DataFrame) -> bytes:
    """A table of bits in which the bit of every hash in the only column of `hashes` is set.

    Its size is bounded, so it may also hold other hashes: it spares rows
    that cannot match, and the match itself is left to a join.
    """
    (name,) = hashes.columns
    n_bits = BITMAP_BITS
    wanted = min(MOST_BITS, BITS_PER_HASH * hashes.count())
    while n_bits < wanted:
        n_bits *= 2
    slot = F.pmod(F.col(name), F.lit(n_bits)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table, size = bytearray(n_bits // 8), BITMAP_BITS // 8
    for row in parts.collect():
        table[(row["part"] - 1) * size : row["part"] * size] = row["bits"]
    return bytes(table)


def may_hold(bits: bytes, hashed: int) -> int:
    slot = hashed % (8 * len(bits))
    return bits[slot >> 3] >> (slot & 7) & 1


def each_once(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """One row for each different text. Only texts that have copies are shuffled."""
    repeated = copies.filter("n_rows > 1").select(F.xxhash64("print").alias("hash"))
    bits = texts.sparkSession.sparkContext.broadcast(bits_of(repeated))

    @F.arrow_udf("boolean")
    def may_repeat(hashes: pa.Array) -> pa.Array:
        return pa.array([bool(may_hold(bits.value, hashed)) for hashed in hashes.to_pylist()], pa.bool_())

    marked = texts.withColumn("repeats", may_repeat(F.xxhash64("print")))
    return marked.filter(~F.col("repeats")).union(marked.filter("repeats").dropDuplicates(["print"])).drop("repeats")


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each batch every word stands outside personal data."""
    for batch in batches:
        n_texts: Counter[str] = Counter()
        for value in batch.column("text"):
            text = value.as_py()
            found = spans(text)
            words = (m.group() for m in plain_words(text, found)) if found else WORD.findall(text)
            n_texts.update({word.lower() for word in set(words)})
        yield pa.record_batch([pa.array(map(signed_hash, n_texts), pa.int64()), pa.array(n_texts.values(), pa.int64())], ["word", "n"])


def revealing_words(seen: DataFrame, texts: DataFrame, n_texts: int) -> DataFrame:
    """The words that reveal an entity, each with its highest disclosure.

    `seen` has print, entity and the words beside it; `texts` has each of
    the `n_texts` different texts once. Disclosure is the pointwise mutual
    information of entity and word over all texts, divided by the
    information of the entity: 1 where the word stands in no text without
    the entity beside it, and little for a word that is common anywhere.
    A word that stands beside an entity once may do so by chance, so that
    doesn't count unless the entity contains it, as many addresses contain
    a name.
    """
    together = seen.select("print", "entity", F.inline("words")).groupBy("print", "entity", "word").agg(F.max("named").alias("named"))
    counted_pairs = together.groupBy("entity", "word").agg(F.count("*").alias("together"), F.max("named").alias("named"))
    pairs = keep(counted_pairs.filter(F.col("named") | (F.col("together") >= LEAST_TEXTS)).drop("named"))
    with_entity = seen.select("print", "entity").distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    with_word = texts.select("text").mapInArrow(count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("with_word"))
    entities = with_entity.join(pairs.groupBy("entity").agg(F.count("*").alias("n_pairs")), "entity")
    words = keep(with_word.join(pairs.groupBy("word").agg(F.count("*").alias("n_pairs")), "word"))
    spread, hot = F.xxhash64("entity", "word"), hot_threshold(pairs.count())
    counted = attach(attach(pairs, entities, "entity", "with_entity", "n_pairs", spread, hot), words, "word", "with_word", "n_pairs", spread, hot)
    shared = F.log(F.col("together") * F.lit(float(n_texts)) / (F.col("with_entity") * F.col("with_word")))
    own = F.log(F.lit(float(n_texts)) / F.col("with_entity"))
    judged = counted.select("word", F.when(own > 0, shared / own).otherwise(0.0).alias("disclosure"))
    return judged.filter(F.col("disclosure") >= GENERALISE_FROM).groupBy("word").agg(F.max("disclosure").alias("disclosure"))


def places(text: str, bits: bytes) -> list[dict]:
    """Where the words that `bits` may hold stand in `text`, outside personal data."""
    told = {word for word in set(WORD.findall(text)) if may_hold(bits, signed_hash(word.lower()))}
    if not told:
        return []
    found: dict[str, list[dict]] = {}
    for m in plain_words(text, spans(text)):
        if m.group() in told:
            found.setdefault(m.group().lower(), []).append({"start": m.start(), "end": m.end()})
    return [{"word": signed_hash(word), "at": at} for word, at in found.items()]


PLACES = pa.list_(pa.struct([("word", pa.int64()), ("at", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))


def mark_everywhere(texts: DataFrame, strong: DataFrame) -> DataFrame:
    """All places of the words in `strong`: print and disclosing, for each different text that has any.

    `texts` has print and text. Only words that may be in `strong` leave
    the task that read them, and copies of a text are looked up once.
    """
    bits = texts.sparkSession.sparkContext.broadcast(bits_of(strong.select("word")))

    @F.arrow_udf("array<struct<word: bigint, at: array<struct<start: int, end: int>>>>")
    def look_up(texts: pa.Array) -> pa.Array:
        return pa.array([places(text.as_py(), bits.value) for text in texts], PLACES)

    told = texts.select("print", look_up("text").alias("places")).filter(F.size("places") > 0).dropDuplicates(["print"])
    found = keep(told.select("print", F.explode("places").alias("p")).select("print", "p.*"))
    weighed = strong.join(found.groupBy("word").agg(F.count("*").alias("n_texts")), "word")
    judged = attach(found, weighed, "word", "disclosure", "n_texts", F.xxhash64("print", "word"), hot_threshold(found.count()))
    action = F.when(F.col("disclosure") >= REMOVE_FROM, "remove").otherwise("generalise")
    terms = F.transform("at", lambda place: F.struct(place["start"].alias("start"), place["end"].alias("end"), F.col("action").alias("action")))
    marked = judged.filter("disclosure is not null").withColumn("action", action).select("print", terms.alias("terms"))
    return marked.groupBy("print").agg(F.sort_array(F.flatten(F.collect_list("terms"))).alias("disclosing"))


def find_private_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text, and the words that reveal it.

    Returns one row per row of `docs`: doc_id, the number of each kind,
    base_sha256 (of the listed spans of the four kinds), spans (all, as
    kind:start:end in characters, end exclusive) and disclosing, every place
    of a revealing word as an array of (start, end, action), where action is
    `generalise` or `remove`. In spans these have the kind `term`. Null and
    empty texts hold nothing. Repeated rows are reported each, a null doc_id
    stays null, an empty table gives no rows; other columns are ignored.
    """

    @F.arrow_udf(FOUND_SQL)
    def look(texts: pa.Array) -> pa.Array:
        return pa.array([describe(text.as_py()) for text in texts], FOUND)

    bound_text_batches(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("print", F.md5("text"))
    found = texts.select("doc_id", "print", look("text").alias("found"), F.monotonically_increasing_id().alias("row"))
    rows = keep(found.select("doc_id", "print", "row", "found.*"))
    seen = rows.select("print", F.explode("contexts").alias("c")).select("print", "c.*")
    copies = keep(rows.groupBy("print").agg(F.count("*").alias("n_rows")))
    texts = texts.select("print", "text")
    terms = mark_everywhere(texts, keep(revealing_words(seen, each_once(texts, copies), copies.count())))
    spread = F.md5(F.col("row").cast("string"))
    joined = attach(rows.drop("contexts"), terms.join(copies, "print"), "print", "disclosing", "n_rows", spread, hot_threshold(rows.count()))
    disclosing = F.coalesce("disclosing", F.array().cast("array<struct<start: int, end: int, action: string>>"))
    listed = F.transform(disclosing, lambda t: F.concat_ws(":", F.lit("term"), t["start"], t["end"]))
    all_spans = F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), listed)
    return joined.select("doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", all_spans.alias("spans"), disclosing.alias("disclosing"))


def masked(text: Column, spans: Column, disclosing: Column) -> Column:
    """The text with personal data and removed words replaced by their kind in brackets, and generalised words by their initial."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array, spans: pa.Array, disclosing: pa.Array) -> pa.Array:
        return pa.array(map(mask_text, texts.to_pylist(), spans.to_pylist(), disclosing.to_pylist()), pa.string())

    return mask(text, spans, disclosing)


def mask_text(text: str | None, spans: str | None, disclosing: list[dict] | None) -> str | None:
    if text is None:
        return None
    general = {term["start"] for term in disclosing or [] if term["action"] == "generalise"}
    parts, done = [], 0
    listed = (span.split(":") for span in (spans or "").split(",") if span)
    for start, end, kind in sorted((int(start), int(end), kind) for kind, start, end in listed):
        if end > done:
            label = text[start] + "." if kind == "term" and start in general else f"[{kind}]"
            parts += [text[done : max(done, start)], label]
            done = end
    return "".join([*parts, text[done:]])
