"""Personal data in texts, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the
text as it stands. A second pass rewrites the text character by character, with
the source position of every character it emits: look-alike letters become
plain ones, spelled digits become digits, and "at" and "dot" in their usual
disguises become signs. What the detectors find there is mapped back to the
characters it came from.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT, _NOT_DIGIT = re.compile(r"[0-9]"), re.compile(r"[^0-9]")

#: Letters and digits that look like the plain ones below them.
_LOOKALIKES = str.maketrans(
    "аеорсухікмтвнАЕОРСУХІКМТВНοανρικτАΒΕΖΗΙΚΜΝΟΡΤΥΧ＠．＋－﹫․",
    "aeopcyxikmtbhAEOPCYXIKMTBHoavpiktABEZHIKMNOPTYX@.+-@.",
) | {first + k: ord("0") + k for first in (0xFF10, 0x0660, 0x06F0, 0x0966) for k in range(10)} | {
    first + k: ord("a") + k for first in (0xFF21, 0xFF41) for k in range(26)
}
_HAS_LOOKALIKE = re.compile("[" + "".join(map(chr, _LOOKALIKES)) + "]")

_DIGITS = {w: str(k) for k, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_SPELLED = "|".join(_DIGITS)
#: Runs of at least three spelled digits, with or without figures between them.
_SPELLED_RUN = re.compile(rf"(?i)\b(?:{_SPELLED})(?:[ ,.-]{{1,2}}(?:{_SPELLED}|[0-9]+)){{2,}}\b")
_SPELLED_PART = re.compile(rf"(?i)({_SPELLED})|([0-9])")
_SIGN = r"(?:\s*[\[({{<]\s*{0}\s*[\])}}>]\s*|\s+{0}\s+)"
_AT, _DOT = _SIGN.format("(?:at|@)"), _SIGN.format(r"(?:dot|\.)")
#: Last parts of domains that disguised addresses may have; in prose, other words follow "dot".
_TOP_DOMAINS = "com|org|net|edu|gov|info|biz|io|co|ai|app|dev|uk|de|fr|es|eu|nl|ch|ca|au|jp|cn|ru|br|example|test|invalid"
_DOMAIN_AFTER_AT = rf"[a-z0-9-]+(?:(?:\.|{_DOT})[a-z0-9-]+)*(?:{_DOT}|\.)(?:{_TOP_DOMAINS})\b"
#: An address whose @ or dots are written out.
_DISGUISED = re.compile(rf"(?i)(?<![a-z0-9._%+-])[a-z0-9_%+-]+(?:(?:\.|{_DOT})[a-z0-9_%+-]+)*(?:@|{_AT}){_DOMAIN_AFTER_AT}")
#: The end of every such address, from the a of "at" or the @ on; much faster to search for.
_MAYBE_DISGUISED = re.compile(rf"[@aA](?:(?<=@)|[tT](?=[\s\])}}>]))(?:\s*[\])}}>])?\s*(?i:{_DOMAIN_AFTER_AT})")
#: Words before "at" and a plain domain that speak of a site, not of a mailbox.
_SITE_MENTION = re.compile(
    r"(?i)(?:us|me|him|her|them|it|this|that|these|one|more|and|or|is|are|was|be|up|out|now|here|online|live|free|only|also|look|looking|looked|"
    r"available|found|find|read|see|seen|visit|site|website|page|blog|shop|store|hosted|published|posted|work|works|worked|working|"
    r"download|downloaded|order|register|information|details)\s+at\s+[a-z0-9.-]+"
)
#: A written-out dot between figures, with the figure before it.
_DOT_IN_NUMBER = re.compile(rf"(?i)[0-9]{_DOT}(?=[0-9])")
_AT_SIGN, _DOT_SIGN = re.compile(f"(?i){_AT}"), re.compile(f"(?i){_DOT}")


def emails(text: str) -> list[Span]:
    """Leftmost addresses, found from their @ signs: what is before an @ can only start one there."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return out


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _matches(pattern: re.Pattern, good: Callable[[str], bool]) -> Callable[[str, int], list[Span]]:
    return lambda text, first=0: [m.span() for m in pattern.finditer(text, first) if good(m[0])]


_digits = lambda found: _NOT_DIGIT.sub("", found)
DETECTORS: dict[str, Callable[..., list[Span]]] = {
    "ip": _matches(_IP, lambda found: all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in found.split("."))),
    "card": _matches(_CARD, lambda found: 13 <= len(d := _digits(found)) <= 19 and _luhn(d)),
    "phone": _matches(_PHONE, lambda found: 9 <= len(_digits(found)) <= 15),
}


def detect(text: str) -> dict[str, list[Span]]:
    """Plain identifiers by kind. Texts without digits are only searched for addresses."""
    digit = _DIGIT.search(text)
    found = {"email": emails(text), "ip": [], "card": [], "phone": []}
    if digit:
        found |= {kind: DETECTORS[kind](text, digit.start()) for kind in ("ip", "card")}
        found["phone"] = DETECTORS["phone"](text) if "+" in text else []
    return found


def _rewritten(text: str, pieces: list[tuple[int, int, str]]) -> tuple[str, list[int], list[int]]:
    """The text with pieces replaced, and (start in it, start in the source) of its parts."""
    out, here, there, at, length = [], [0], [0], 0, 0
    for start, end, new in pieces:
        out += [text[at:start], new]
        for shown, source in ((length + start - at, start), (length + start - at + len(new), end)):
            here.append(shown)
            there.append(source)
        length, at = here[-1], end
    return "".join([*out, text[at:]]), here, there


def disguised(text: str) -> dict[str, list[Span]]:
    """Spans of identifiers that only show once disguises are undone."""
    plain = text.translate(_LOOKALIKES) if not text.isascii() and _HAS_LOOKALIKE.search(text) else text
    pieces, lower = [], plain.lower()
    if sum(lower.count(f"{digit} ") + lower.count(f"{digit}-") + lower.count(f"{digit},") for digit in _DIGITS) > 1:
        for m in _SPELLED_RUN.finditer(plain):
            parts = list(_SPELLED_PART.finditer(m[0]))
            pieces.append((*m.span(), "".join(_DIGITS[p[1].lower()] if p[1] else p[2] for p in parts)))
    if _MAYBE_DISGUISED.search(plain):
        for m in _DISGUISED.finditer(plain):
            address = _DOT_SIGN.sub(".", _AT_SIGN.sub("@", m[0]))
            if address != m[0] and not _SITE_MENTION.fullmatch(m[0]):
                pieces.append((*m.span(), address))
    pieces += [(m.start() + 1, m.end(), ".") for m in _DOT_IN_NUMBER.finditer(plain)]
    if plain is text and not pieces:
        return {}
    pieces, found = [], sorted(pieces)
    for piece in found:
        if not pieces or piece[0] >= pieces[-1][1]:
            pieces.append(piece)
    shown, here, there = _rewritten(plain, pieces)

    def source(position: int, is_end: bool) -> int:
        k = (bisect_left if is_end else bisect_right)(here, position) - 1
        if k % 2:  # inside a replaced piece: its whole source counts
            return there[k + is_end]
        return there[k] + position - here[k]

    return {kind: [(source(a, False), source(b, True)) for a, b in spans] for kind, spans in detect(shown).items()}


def find_spans(text: str | None) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Plain spans by kind, and all spans: those and the disguised ones that reach beyond each plain one of their kind."""
    text = text or ""
    plain = detect(text)
    every = {kind: list(spans) for kind, spans in plain.items()}
    for kind, spans in disguised(text).items():
        starts = [start for start, _ in plain[kind]]  # plain spans are in order and apart
        for start, end in spans:
            k = bisect_right(starts, start) - 1
            if k < 0 or plain[kind][k][1] < end:
                every[kind].append((start, end))
        every[kind].sort()
    return plain, every


def listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_email, n_ip, n_card, n_phone, base_sha256, spans) of every row.

    Positions count code points, ends exclusive. The counts and the digest
    cover the plain spans, ``spans`` lists the disguised ones too. A null text
    counts as empty; repeated rows and null ids give a row each.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [find_spans(t) for t in rows["text"]]
            out = {"id": rows["id"]} | {f"n_{kind}": [len(plain[kind]) for plain, _ in found] for kind in KINDS}
            out["base_sha256"] = [hashlib.sha256(listed(plain).encode()).hexdigest() for plain, _ in found]
            yield pd.DataFrame(out | {"spans": [listed(every) for _, every in found]})

    kind = docs.schema[id_col].dataType.simpleString()
    schema = "id string, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    # As text, since pandas rounds large numbers that stand beside a null.
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(run, schema).withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
