"""Personal data in running text, disguised or not, with offsets into the original text.

Plain identifiers are found by fixed rules. Disguised ones are found in a
normalised copy of the text. Transducers write that copy: one replaces
look-alike letters and digits of other scripts, one reads spelled digits
("four two"), one reads "(at)" and "[dot]" and their kin. Each output character
remembers the stretch of source characters that it stands for, so whatever is
found in the copy maps back to exact offsets. Finds that touch a plain
identifier of the same kind are dropped: the plain one stays.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sketchframe.llm.frames import map_arrow

Span = tuple[int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# An address can only begin where a run of digits begins, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_emails(text: str) -> list[Span]:
    """Each at sign with the local part before it and a domain after it, in linear time."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def find_ips(text: str) -> list[Span]:
    return [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def find_cards(text: str) -> list[Span]:
    """Runs of 12 to 19 digits, single spaces or hyphens between them, with a valid check digit."""
    return [m.span() for m in _CARD.finditer(text)
            if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]


def find_phones(text: str) -> list[Span]:
    return [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


FINDERS: dict[str, Callable[[str], list[Span]]] = {
    "email": find_emails, "ip": find_ips, "card": find_cards, "phone": find_phones}

# Letters of other scripts, phonetic letters and small capitals that look like plain Latin ones.
_LOOKALIKES = {other: plain for others, plains in (
    ("АВЕЅІЈКМНОРСТУХԌԚԜѴҮӀ", "ABESIJKMHOPCTYXGQWVYI"), ("аеіјорсухѕԁԛԝһкгүѵѡӏ", "aeijopcyxsdqwhkryvwl"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧϹͿ", "ABEZHIKMNOPTYXCJ"), ("αονιρυκγχηωτϲϳ", "aovipukyxnwtcj"),
    ("օսհոցզա", "ouhngqw"), ("ɑɡɩɪʏʋ", "agiiyv"), ("ᴀʙᴄᴅᴇɢʜᴊᴋʟᴍɴᴏᴘʀꜱᴛᴜᴠᴡᴢ", "abcdeghjklmnoprstuvwz"),
) for other, plain in zip(others, plains, strict=True)}
# English names of the digits; "oh" is read for zero only between other digits.
_SPELLED = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
            "eight": "8", "nine": "9"}
_NUMBER = "|".join(_SPELLED)
_SPELLED_RUN = re.compile(rf"(?i)(?<![^\W_])(?:{_NUMBER})(?:[ ,-]{{1,2}}(?:{_NUMBER}|oh|[0-9])(?![^\W_]))+")
_SPELLED_PART = re.compile(rf"(?i){_NUMBER}|oh|[0-9]")
_BRACKETED = re.compile(r"(?i) {0,2}[(\[{<] {0,2}(at|dot|@|\.|punkt|point|punto|arroba) {0,2}[)\]}>] {0,2}")
_AT_SIGNS = ("at", "@", "arroba")
# Bare words are a disguise only as a whole address: name at host dot domain.
_BARE = re.compile(r"(?i)(?<![^\W_])[a-z0-9._%+-]{1,64}( {1,2}at {1,2})[a-z0-9-]{1,63}(?: {1,2}dot {1,2}[a-z0-9-]{1,63})+(?![^\W_])")
_BARE_DOT = re.compile(r"(?i) {1,2}dot {1,2}")
_DIGIT_DOT = re.compile(r"(?i)(?<=[0-9]) {1,2}dot {1,2}(?=[0-9])")


class Copy:
    """A rewritten text whose every character knows the source characters it stands for."""

    def __init__(self, text: str) -> None:
        self.text = text
        self._starts = range(len(text))
        self._ends = range(1, len(text) + 1)

    def rewrite(self, changes: list[tuple[int, int, str]]) -> None:
        """Replace stretches ``(start, end, new)`` of the copy, given in order and apart."""
        if not changes:
            return
        text, starts, ends, at = [], [], [], 0
        for lo, hi, new in [*changes, (len(self.text), len(self.text), "")]:
            text += [self.text[at:lo], new]
            starts += self._starts[at:lo]
            ends += self._ends[at:lo]
            if lo < hi:
                starts += [self._starts[lo]] * len(new)
                ends += [self._ends[hi - 1]] * len(new)
            at = hi
        self.text, self._starts, self._ends = "".join(text), starts, ends

    def source(self, span: Span) -> Span:
        return self._starts[span[0]], self._ends[span[1] - 1]


@lru_cache(maxsize=1 << 16)
def _plain(char: str) -> str | None:
    """The ASCII character that ``char`` is a disguise of, if any."""
    digit = unicodedata.digit(char, None)
    if digit is not None:
        return str(digit) if unicodedata.category(char) == "Nd" else None
    # Full-width, mathematical and other styled forms stand for one plain character.
    plain = unicodedata.normalize("NFKC", char)
    plain = _LOOKALIKES.get(plain, plain)
    return plain if len(plain) == 1 and plain.isascii() else None


_FOREIGN = re.compile(r"[^\x00-\u024f\u2000-\u206f]")


def _same_letters(copy: Copy) -> list[tuple[int, int, str]]:
    found = ((m.start(), _plain(m[0])) for m in _FOREIGN.finditer(copy.text))
    return [(i, i + 1, new) for i, new in found if new]


def _same_digits(copy: Copy) -> list[tuple[int, int, str]]:
    changes = []
    for run in _SPELLED_RUN.finditer(copy.text):
        at = run.start()
        for part in _SPELLED_PART.finditer(copy.text, run.start(), run.end()):
            word = part[0].lower()
            changes.append((at, part.end(), _SPELLED.get(word, "0" if word == "oh" else word)))
            at = part.end()
    return changes


def _same_signs(copy: Copy) -> list[tuple[int, int, str]]:
    changes = [(*m.span(), "@" if m[1].lower() in _AT_SIGNS else ".") for m in _BRACKETED.finditer(copy.text)]
    changes += [(*m.span(), ".") for m in _DIGIT_DOT.finditer(copy.text)]
    for m in _BARE.finditer(copy.text):
        bare = [(*m.span(1), "@")] + [(*d.span(), ".") for d in _BARE_DOT.finditer(copy.text, m.end(1), m.end())]
        changes += [b for b in bare if not any(b[0] < hi and lo < b[1] for lo, hi, _ in changes)]
    return sorted(changes)


_HINT = re.compile(rf"(?i)[^\x00-\u024f\u2000-\u206f]|[(\[{{<] {{0,2}}(?:at|dot|@|\.|punkt|point|punto|arroba) {{0,2}}[)\]}}>]| dot |(?:{_NUMBER})[ ,-]{{1,2}}(?:{_NUMBER}|oh|[0-9])")


def find_personal_data(text: str | None) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """The plain and the disguised identifiers of a text by kind, as code points with exclusive ends."""
    text = text or ""
    plain = {kind: find(text) for kind, find in FINDERS.items()}
    disguised: dict[str, list[Span]] = {kind: [] for kind in FINDERS}
    if _HINT.search(text):
        copy = Copy(text)
        for transduce in (_same_letters, _same_digits, _same_signs):
            copy.rewrite(transduce(copy))
        if copy.text != text:
            for kind, find in FINDERS.items():
                spans = map(copy.source, find(copy.text))
                disguised[kind] = [s for s in spans if not any(s[0] < hi and lo < s[1] for lo, hi in plain[kind])]
    return plain, disguised


def listed(spans: dict[str, list[Span]]) -> str:
    """``kind:start:end`` by start, then in the order of the kinds, joined by commas."""
    order = {kind: i for i, kind in enumerate(FINDERS)}
    rows = sorted((start, order[kind], end, kind) for kind, found in spans.items() for start, end in found)
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in rows)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, counts and digest of the plain identifiers, and all spans.

    ``n_email, n_ip, n_card, n_phone`` and ``base_sha256`` describe the plain
    identifiers; ``spans`` lists these and the ``n_disguised`` others. A null
    text counts as empty. Rows that repeat an id are searched one by one. An
    empty table gives an empty result. Other columns are ignored.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType),
        *[T.StructField(f"n_{kind}", T.LongType()) for kind in FINDERS],
        T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType()),
        T.StructField("n_disguised", T.LongType()),
    ])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                plain, disguised = find_personal_data(text.as_py())
                every = {kind: plain[kind] + disguised[kind] for kind in FINDERS}
                rows.append((*map(len, plain.values()), sha256(listed(plain).encode()).hexdigest(), listed(every),
                             sum(map(len, disguised.values()))))
            kinds = [pa.int64()] * len(FINDERS) + [pa.string(), pa.string(), pa.int64()]
            columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.names)

    return map_arrow(docs.select(id_col, F.col(text_col).cast("string")), search, schema)
