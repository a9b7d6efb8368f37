"""Replace personal data by surrogates of the same kind and format.

E-mail addresses, phone numbers, card numbers, IP addresses and personal names
are detected. Each entity gets a surrogate derived from a secret key, so all
its mentions, in any spelling and any document, get the same one. Digits stay
digits, letters keep their case and script, punctuation stays, valid card
numbers stay valid, and common given names keep their gender.

Phone numbers are told by their number of digits, in any grouping. Names are
told by a common given name, a title, an introduction ("my name is") or, for
other capitalised pairs, by what follows: a verb of people or an address. Once
a name is found, its parts are replaced wherever they stand alone in that text.
Capitalised pairs without any such sign stay, as most are places and headings;
so do names written in scripts without capitals, and given names before a word
for a place or a thing ("Victoria Station").

Surrogates are checked over the whole corpus. If two entities would get the
same one, or one would equal a real entity, all but one entity draw again.
Given names are exchanged among each other instead.

Null texts stay null, empty ones stay empty. Repeated rows are rewritten each.
Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.given_names import GROUP, NAMES
from marketlens.llm.tables import KeyBits, store

_ADDRESS = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d))"
)
_NUMBER = re.compile(r"(?<![\w+])(?:\+ ?)?\(?\d(?:(?:\) ?|[ ./\u00a0\u2011-]\(?| [-/\u2013(] ?)?\d){6,}(?!\w)")
_GROUPED_PHONE = re.compile(r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]\d{3,4}(?![\w-])")
_NO_PHONE = re.compile(
    r"\d{4}([-./])\d\d?\1\d\d?(?!\d).*|\d\d?([-./])\d\d?\2\d{4}(?!\d).*|\d+\.\d+|[1-9]\d{0,2}(?:\.\d{3})+|[1-9](?: \d{3})+|(?:(?:19|20)\d\d[ /-]?)+"
)
"""Dates, decimals, thousands and years."""
_PHONE_CUE = re.compile(r"(?:phone|tel|telefon|teléfono|téléphone|telefone|mobile|móvil|mobil|cell|call|fax|fon|тел|телефон|τηλ|τηλέφωνο)\W{0,3}$", re.I)

_GAP = r"[^\S\n]*+\n?+[^\S\n]*+(?<=\s)"
_CAPITAL = r"[^\W\d_a-zß-öø-ÿа-џΐά-ώ]"
_WORD = rf"{_CAPITAL}(?:\.|[^\W\d_]++(?:[-'’](?!s\b)[^\W\d_]++)*+)"
_PARTICLE = r"(?:de|del|della|di|da|do|dos|das|du|la|le|van|von|der|den|zu|zur|ter|bin|ibn|al|el|y)"
_RUN = re.compile(rf"(?<![\w@]){_WORD}(?:{_GAP}(?:{_PARTICLE}{_GAP}){{0,3}}{_WORD})*+")
_PART = re.compile(_WORD)
_TITLES = set(
    """mr mrs ms miss mx dr prof professor sir dame herr herrn frau señor señora sr sra don doña monsieur madame mme mlle signor signora senhor
    senhora господин госпожа доктор κύριος κυρία κύριε""".split()
)
_INTRODUCED = re.compile(
    r"(?:\b(?:mr|mrs|ms|dr|prof|sr|sra|mme|mlle|г-н|г-жа|κ|κα)\.?|name is|name ?:|signed(?: by)?:?|mein name ist|ich heiße|je m['’]appelle|me llamo|mi nombre es|"
    r"meu nome é|меня зовут|με λένε|ονομάζομαι|señora?|herrn?|frau|monsieur|madame|господин|госпожа|κύριος|κυρία)\s+$", re.I
)
_BEFORE_NAMES = set(
    """mr mrs ms dr prof sr sra mme mlle г-н г-жа κ κα is name by signed ist heiße appelle llamo es é зовут λένε ονομάζομαι señor señora herr herrn
    frau monsieur madame господин госпожа κύριος κυρία""".split()
)
"""Last words of introductions, which are quicker to look up."""
_PERSONAL = re.compile(
    r",?\s+(?:said|says|told|asked|wrote|writes|replied|lives|lived|was born|died|married|aged|sagte|schrieb|wohnt|dijo|nació|escribió|vive|a dit|habite|"
    r"сказал|родил|написал|живёт|είπε|γεννήθηκε|έγραψε)|[\s,;:(<\[]{1,3}(?:[\w.+-]{1,64}@|\+\d)"
)
_NO_NAMES = set(
    """the a an this that these those it he she we they i you in on at of for and or but if as by to from with when while after before our my his her
    its their der die das ein eine und im am el los las un una y en le les une et dans о в на и но это он она они мы я ο η το οι τα και""".split()
)

_NO_SURNAMES = set(
    """station airport street road avenue lane drive square park garden gardens bridge river lake falls beach bay island islands county city town village
    valley mountain mount hill hills house hall palace castle tower church cathedral abbey college university school institute hospital clinic museum
    library theatre theater hotel inn bank market centre center building court stadium arena line railway harbour harbor port period day week month year
    award prize medal cup act law effect syndrome disease theorem project foundation society company corporation group press times post show hurricane
    bahnhof flughafen straße platz gare aéroport rue estación aeropuerto calle plaza""".split()
)
"""Words after a given name that make it the name of a place or a thing."""


class Mention(NamedTuple):
    start: int
    end: int
    kind: str


def _gaps(text: str, taken: list[Mention]) -> Iterator[tuple[int, int]]:
    """Stretches of a text between mentions."""
    at = 0
    for mention in sorted(taken):
        yield at, mention.start
        at = mention.end
    yield at, len(text)


def _numbers(text: str, run: re.Match) -> Iterator[Mention]:
    """Phone and card numbers in a run of digits."""
    written = run[0]
    digits = re.sub(r"\D", "", written)
    groups = re.findall(r"\d+", written)
    plus = written.startswith("+")
    if 13 <= len(digits) <= 19 and not plus and re.fullmatch(r"\d(?:[ -]?\d)+", written) and (len(groups) == 1 or _luhn(digits) == 0):
        yield Mention(*run.span(), "card")
    elif _NO_PHONE.fullmatch(written):
        return
    elif len(digits) <= 15 and (
        plus or (len(groups) > 1 and written[0] in "(0") or (len(digits) >= 9 and written[0] == "0")
        or (len(digits) >= 9 and len(groups) > 1 and max(map(len, groups)) > 2) or _PHONE_CUE.search(text, max(0, run.start() - 16), run.start())
    ):
        yield Mention(*run.span(), "phone")
    else:
        parts = [Mention(*m.span(), "phone") for m in _GROUPED_PHONE.finditer(text, *run.span())]
        yield from parts or ([Mention(*run.span(), "card")] if 13 <= len(digits) <= 19 and re.fullmatch(r"\d(?:[ -]?\d)+", written) else [])


def _introduced(text: str, at: int) -> bool:
    before = text[max(0, at - 24) : at]
    last = re.split(r"[\s'’]+", before.rstrip(" \t\n.:"))[-1].lower()
    return last in _BEFORE_NAMES and _INTRODUCED.search(before) is not None


def _name(text: str, run: re.Match) -> Mention | None:
    """The personal name in a run of capitalised words."""
    words = list(_PART.finditer(text, *run.span()))
    plain = [w[0].lower().rstrip(".") for w in words]
    titles = [k for k, word in enumerate(plain) if word in _TITLES]
    first = titles[-1] + 1 if titles else 0
    if first == len(words):
        return None
    known = next((k for k in range(first, len(words) - 1) if plain[k] in GROUP), None)
    if not titles and not _introduced(text, run.start()):
        if known is not None and not _NO_SURNAMES.isdisjoint(plain[known + 1 :]):
            return None
        if known is not None:
            first = known
        else:
            while first < len(words) and plain[first] in _NO_NAMES:
                first += 1
            if not 2 <= len(words) - first <= 3 or not _PERSONAL.match(text, run.end()):
                return None
    last = next((k for k in range(first + 1, len(words)) if plain[k] in _NO_NAMES), len(words)) - 1
    if not words[first][0][0].isupper() or plain[first] in _NO_NAMES or (last == first and len(plain[first]) < 2):
        return None
    return Mention(words[first].start(), words[last].end(), "name")


def find_mentions(text: str) -> list[Mention]:
    """All personal data in a text, in order."""
    found = [Mention(*m.span(), m.lastgroup) for m in _ADDRESS.finditer(text)] if "@" in text or "." in text else []
    found += [n for gap in list(_gaps(text, found)) for run in _NUMBER.finditer(text, *gap) for n in _numbers(text, run)]
    names = [n for gap in list(_gaps(text, found)) for run in _RUN.finditer(text, *gap) if (n := _name(text, run))]
    found += names
    parts = {w[0] for n in names for w in _PART.finditer(text, n.start, n.end) if len(w[0]) > 2 or w[0][-1] != "."}
    if parts:
        alone = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(parts | {p.upper() for p in parts}, key=len, reverse=True)))})(?!\w)")
        found += [Mention(*m.span(), "name") for gap in list(_gaps(text, found)) for m in alone.finditer(text, *gap)]
    return sorted(found)


SMALL_TABLE = 50_000
"""Most redrawn entities that are sent to every executor; larger tables are joined by shuffling."""

ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщыэюя", "αβγδεζηθικλμνξοπρστυφχψω")


def entity(kind: str, mention: str) -> str:
    """The form that all spellings of an entity share."""
    if kind in ("phone", "card"):
        return re.sub(r"\D", "", mention)
    return " ".join(mention.lower().split())


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _letter(old: str, value: int) -> str:
    plain = unicodedata.normalize("NFD", old.lower())[0].replace("ς", "σ")
    letters = next((a for a in ALPHABETS if plain in a), ALPHABETS[0])
    new = letters[value % len(letters)]
    return new.upper() if old.isupper() else new


def surrogate(key: bytes, kind: str, canonical: str, draw: int = 0) -> str:
    """Keyed replacement of an entity, in its canonical form."""
    values = b"".join(
        hashlib.blake2b(f"{kind}:{canonical}:{draw}:{part}".encode(), key=key).digest() for part in range(1 + len(canonical) // 64)
    )
    if kind == "ip":
        return ".".join(str(1 + v % 254) for v in values[:4])
    if kind == "name":
        if canonical in GROUP:
            names = NAMES[GROUP[canonical]]
            shift = 1 + int.from_bytes(hashlib.blake2b(b"given", key=key).digest()[:4]) % (len(names) - 1)
            return names[(names.index(canonical) + shift) % len(names)]
        longer = canonical + canonical[-1] * (max(0, 5 - len(canonical)) + draw // 4 if len(canonical) > 1 else 0)
        return "".join(_letter(c, v) if c.isalpha() else c for c, v in zip(longer, values, strict=False))
    kept = canonical.rfind(".") if kind == "email" else len(canonical)
    new = "".join(
        str(v % 10) if c.isdigit() else _letter(c, v) if c.isalpha() else c for c, v in zip(canonical[:kept], values, strict=False)
    ) + canonical[kept:]
    if kind == "card" and _luhn(canonical) == 0:
        new = next(new[:-1] + d for d in "0123456789" if _luhn(new[:-1] + d) == 0)
    return new


def dress(mention: str, kind: str, new: str) -> str:
    """Write a surrogate in the format of the mention it replaces."""
    if kind in ("phone", "card"):
        digits = iter(new)
        return re.sub(r"\d", lambda _: next(digits), mention)
    if kind == "ip":
        return new
    if kind == "name":
        if len(mention) > 1 and mention.isupper():
            return new.upper()
        capitals = {i for i, c in enumerate(mention) if c.isupper()} if len(new) >= len(mention) else {0}
        return "".join(c.upper() if i in capitals else c for i, c in enumerate(new))
    spaced = iter(re.findall(r"\S", new))
    return "".join(n.upper() if o.isupper() else n for o, n in zip(mention, spaced, strict=True))


def _entities(text: str, mention: Mention) -> Iterator[tuple[int, int, str]]:
    """Place and common form of what gets a surrogate of its own: every part of a name, or the whole mention."""
    start, end, kind = mention
    if kind != "name":
        yield start, end, entity(kind, text[start:end])
        return
    for part in _PART.finditer(text, start, end):
        if part[0][-1] != ".":
            yield *part.span(), entity(kind, part[0])
        else:
            yield part.start(), part.end() - 1, entity(kind, part[0][:-1])


def _mentions(docs: DataFrame) -> DataFrame:
    """Distinct entities of every text (text_key, kind, entity), and a row without an entity for each text with personal data."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text"), strict=True):
                mentions = find_mentions(text.as_py() or "")
                found |= {(key, None, None)} if mentions else set()
                found |= {
                    (key, mention.kind, name) for mention in mentions for _, _, name in _entities(text.as_py(), mention)
                    if mention.kind != "name" or (name not in GROUP and len(name) > 1)
                }
            columns = zip(*found, strict=True) if found else [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True)], names=["text_key", "kind", "entity"]
            )

    return docs.select("text_key", "text").mapInArrow(find, "text_key bigint, kind string, entity string")


def redrawn(entities: DataFrame, key: bytes) -> DataFrame:
    """Entities whose first surrogate is taken or real, with the number of the draw that is free.

    ``entities`` has columns kind and entity, each pair once.
    """
    settled: list[DataFrame] = []
    pending, draw = entities, 0
    while True:
        new = F.udf(lambda kind, name, turn=draw: surrogate(key, kind, name, turn), "string", useArrow=True)
        drawn = store(pending.select("kind", "entity", new("kind", "entity").alias("new"), F.lit(draw).alias("draw")), "surrogates")
        first = Window.partitionBy("kind", "new").orderBy("entity")
        free = drawn.withColumn("place", F.row_number().over(first)).where("place = 1").drop("place")
        free = free.join(entities.select("kind", F.col("entity").alias("new")), ["kind", "new"], "left_anti")
        if settled:
            free = free.join(reduce(DataFrame.unionByName, settled).select("kind", "new"), ["kind", "new"], "left_anti")
        settled.append(store(free, "surrogates"))
        pending = store(drawn.join(settled[-1].select("kind", "entity"), ["kind", "entity"], "left_anti").select("kind", "entity"), "pending")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, settled).where("draw > 0").select("kind", "entity", "draw")
        draw += 1


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Documents with surrogates in place of personal data: doc_id, text and n_replaced."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            personal = with_mentions.may_hold(batch.column("text_key").to_numpy().view(np.uint64))
            for text, draws, concerned in zip(batch.column("text"), batch.column("draws"), personal, strict=True):
                plain = text.as_py()
                turns = {(d["kind"], d["entity"]): d["draw"] for d in draws.as_py() or []}

                mentions, pieces, at = find_mentions(plain) if plain and concerned else [], [], 0
                for mention in mentions:
                    for start, end, name in _entities(plain, mention):
                        new = surrogate(key, mention.kind, name, turns.get((mention.kind, name), 0))
                        pieces += [plain[at:start], dress(plain[start:end], mention.kind, new)]
                        at = end
                texts.append("".join([*pieces, plain[at:]]) if mentions else plain)
                counts.append(len(mentions))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], names=["doc_id", "text", "n_replaced"]
            )

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    mentions = store(_mentions(keyed), "mentions")
    concerned_texts = mentions.where("kind is null").select("text_key").distinct()
    with_mentions = KeyBits.of(concerned_texts, "text_key", KeyBits.size_for(concerned_texts.count()))
    mentions = mentions.where("kind is not null")
    again = store(redrawn(mentions.select("kind", "entity").distinct(), key), "redrawn")
    draws = mentions.join(again, ["kind", "entity"]).distinct().groupBy("text_key").agg(F.collect_list(F.struct("kind", "entity", "draw")).alias("draws"))
    draws = store(draws, "draws")
    if draws.count() <= SMALL_TABLE:
        draws = F.broadcast(draws)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(draws, "text_key", "left").select("doc_id", "text", "draws", "text_key").mapInArrow(
        rewrite, f"doc_id {id_type}, text string, n_replaced bigint"
    )


def pseudonymous_documents(spark, sf_dir: str, key: bytes = b"rotate this key for every release") -> DataFrame:
    """The whole corpus with personal data replaced."""
    return replace_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"), key)
