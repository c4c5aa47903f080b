"""Pseudonyms for personal data that keep its format.

Emails, phone and card numbers, bank accounts, network addresses, dates, passwords,
tokens and private keys are found by pattern and, where they have one, by their check digit or range.
Each value is replaced by another of the same format: its number within the
format goes through a keyed Feistel permutation. Equal values therefore stay
equal in every document, different ones stay different, and only the holder of
the key can reverse it.

Long secrets are permuted block by block, from their first to their last character.

Defined results: a null text stays null, and a text without personal data is
unchanged. Repeated rows get equal pseudonyms. An empty table gives no rows. Digits that fail validation, such as version numbers, are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import blake2b
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
BLOCK = 200
DIGITS, LOWER, UPPER, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below ``size``: a Feistel network, walked until it lands below ``size``."""
    if size < 2:
        return value
    half = ((size - 1).bit_length() + 1) // 2
    width, mask = (half + 7) // 8, (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            mixed, block = b"", 0
            while len(mixed) < width:
                salt = f"{kind}/{size}/{turn}/{block}".encode()
                mixed += blake2b(right.to_bytes(width, "big") + salt, key=key, digest_size=min(64, width)).digest()
                block += 1
            left, right = right, left ^ (int.from_bytes(mixed[:width], "big") & mask)
        value = left << half | right
        if value < size:
            return value


def spelled(text: str, key: bytes, kind: str, alphabet: str = "") -> str:
    """Permute a string among those with the same kinds of characters in the same places; long ones in blocks."""
    if len(text) > BLOCK:
        blocks = [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)]
        return "".join(spelled(b, key, f"{kind}/{i}" if i else kind, alphabet) for i, b in enumerate(blocks))
    sets = [alphabet if c in alphabet else next((s for s in (DIGITS, LOWER, UPPER) if c in s), c) for c in text]
    value, size = 0, 1
    for c, chars in zip(text, sets, strict=True):
        value, size = value * len(chars) + chars.index(c), size * len(chars)
    value, out = permuted(value, size, key, f"{kind}/{[len(s) for s in sets]}"), []
    for chars in reversed(sets):
        value, at = divmod(value, len(chars))
        out.append(chars[at])
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that follows the digits of a card number."""
    doubled = sum(sum(divmod(2 * int(c), 10)) for c in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def _refill(form: str, digits: str) -> str:
    """Put digits into the places of another text's digits."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in form)


def _card(m: re.Match[str], key: bytes) -> str | None:
    digits = re.sub(r"\D", "", m[0])
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = spelled(digits[1:-1], key, "card")
    return _refill(m[0], digits[0] + body + luhn_digit(digits[0] + body))


def _phone(m: re.Match[str], key: bytes) -> str | None:
    digits = re.sub(r"\D", "", m["national"])
    if not 7 <= len(digits) <= 13:
        return None
    return m[0][: m.start("national") - m.start()] + _refill(m["national"], digits[0] + spelled(digits[1:], key, "phone"))


def _address(m: re.Match[str], key: bytes) -> str | None:
    parts = [int(x) for x in m[0].split(".")]
    if max(parts) > 255 or parts[0] in (0, 127):
        return None
    # Single hosts, multicast and reserved addresses stay within their own range.
    first, end = next((a, b) for a, b in ((1, 224), (224, 240), (240, 256)) if parts[0] < b)
    value = permuted(int.from_bytes(bytes(parts), "big") - (first << 24), (end - first) << 24, key, f"ip/{first}") + (first << 24)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _email(m: re.Match[str], key: bytes) -> str:
    host, _, top = m["host"].rpartition(".")
    return f"{spelled(m['user'], key, 'user')}@{spelled(host, key, 'host')}.{top}"


def _social(m: re.Match[str], key: bytes) -> str | None:
    area, group, serial = (int(x) for x in m[0].split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    areas = [a for a in range(1, 900) if a != 666]
    value = permuted((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, key, "social")
    return f"{areas[value // 9999 // 99]:03}-{value // 9999 % 99 + 1:02}-{value % 9999 + 1:04}"


def _account(m: re.Match[str], key: bytes) -> str | None:
    plain = m[0].replace(" ", "")
    number = lambda text: int("".join(str(int(c, 36)) for c in text))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = spelled(plain[4:], key, "account")
    left = iter(f"{plain[:2]}{98 - number(body + plain[:2] + '00') % 97:02}{body}")
    return "".join(c if c == " " else next(left) for c in m[0])


FIRST, DAYS = date(1900, 1, 1), (date(2100, 1, 1) - date(1900, 1, 1)).days


def _date(m: re.Match[str], key: bytes) -> str | None:
    year = m["year"] or m["year2"]
    month, day = (m["month"], m["day"]) if m["year"] else (m["month2"], m["day2"])
    try:
        at = (date(int(year), int(month), int(day)) - FIRST).days
    except ValueError:
        return None
    if not 0 <= at < DAYS:
        return None
    new = FIRST + timedelta(permuted(at, DAYS, key, "date"))
    return f"{new:%Y-%m-%d}" if m["year"] else f"{new:%d.%m.%Y}"


def _secret(m: re.Match[str], key: bytes) -> str | None:
    name = next(n for n in ("key", "double", "single", "plain") if m[n])
    value = m[name] if name != "plain" else m[name].rstrip(".,;:)]}")  # signs of the sentence around it
    if len(value) < (6 if re.search(r"\d", value) else 8) or "://" in value:
        return None
    alphabet = HEX if set(value) <= set(HEX) else ""
    at = m.start(name) - m.start()
    return m[0][:at] + spelled(value, key, "secret", alphabet) + m[0][at + len(value) :]


def _web_token(m: re.Match[str], key: bytes) -> str:
    return "eyJ" + spelled(m[0][3:], key, "web token")


def _private_key(m: re.Match[str], key: bytes) -> str:
    at = m.start("body") - m.start()
    return m[0][:at] + spelled(m["body"], key, "private key")


def _long_address(m: re.Match[str], key: bytes) -> str | None:
    try:
        address = IPv6Address(m[0])
    except ValueError:
        return None
    if len(re.findall(r"[^:]+", m[0])) < 3 or not re.search(r"\d", m[0]) or address.is_loopback:
        return None
    return spelled(m[0].lower(), key, "long address", HEX)


# What to look for, in order: an earlier kind wins where two begin at the same place.
KINDS: dict[str, tuple[str, Callable[[re.Match[str], bytes], str | None]]] = {
    "email": (r"(?P<user>[\w.+-]{1,64})@(?P<host>[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,24})\b", _email),
    "private key": (
        r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?P<body>(?:\s{0,2}[A-Za-z0-9+/=]{16,})+(?:\s{0,2}[A-Za-z0-9+/=]{1,15}(?=\s{0,2}-----END))?)",
        _private_key,
    ),
    "web token": (r"\beyJ[\w-]{8,}(?:\.[\w-]+){1,4}", _web_token),
    "secret": (
        r"""(?:(?i:password|passwd|pwd|token|secret|(?:api|access|private)[_-]?key)(?:[_-]\w{1,30})?["']?\s{0,3}[=:]\s{0,3}"""
        r"""(?:"(?P<double>[^"\n]{6,})"|'(?P<single>[^'\n]{6,})'|["']?(?P<plain>[^\s"'`<>&]{6,}))|\bAKIA(?P<key>[A-Z0-9]{8,}))""",
        _secret,
    ),
    "account": (r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _account),
    "address": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    "long address": (r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])", _long_address),
    "date": (
        r"(?<!\d)(?:(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)|(?P<day2>\d\d)\.(?P<month2>\d\d)\.(?P<year2>\d{4}))(?!\d)",
        _date,
    ),
    "social": (r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", _social),
    "card": (r"(?<![\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\d-])", _card),
    "phone": (r"(?:\+\d{1,3}[ .-]?|(?<![\w+]))(?P<national>\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|(?<=\d[ .-])\d{1,4}(?:[ .-]\d{2,8}){1,3})(?!\d)", _phone),
}
FINDERS = [(name, re.compile(pattern), replace) for name, (pattern, replace) in KINDS.items()]
LIKELY = re.compile(r"[0-9@=:]|AKIA|eyJ|-----BEGIN")  # every kind needs one of these
AROUND = 300


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """The text with its personal data replaced, and the number of values replaced."""
    out, found, begin = [], 0, 0
    # Only the lines' stretches around digits and signs of personal data are searched.
    for first, last in _stretches(text):
        out.append(text[begin:first])
        part, n = _replaced(text[first:last], key)
        out.append(part)
        found, begin = found + n, last
    return "".join(out) + text[begin:], found


def _stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text that can hold personal data, cut at white space."""
    spans: list[list[int]] = []
    at = 0
    while m := LIKELY.search(text, at):
        first = max(text.rfind(" ", 0, max(0, m.start() - 80)), spans[-1][1] if spans else 0, 0)
        last = text.find(" ", m.end() + AROUND)
        last = len(text) if last < 0 else last
        if spans and first <= spans[-1][1]:
            spans[-1][1] = last
        else:
            spans.append([first, last])
        if last == len(text):
            break
        at = max(m.end(), last - 4)  # a secret may follow up to three blanks after its sign
    return [(a, b) for a, b in spans]


def _replaced(text: str, key: bytes) -> tuple[str, int]:
    taken: list[tuple[int, int, str]] = []
    for _, pattern, replace in FINDERS:
        for m in pattern.finditer(text):
            if any(a < m.end() and m.start() < b for a, b, _ in taken):
                continue
            new = replace(m, key)
            if new is not None:
                taken.append((m.start(), m.end(), new))
    out, at = [], 0
    for a, b, new in sorted(taken):
        out += [text[at:a], new]
        at = b
    return "".join(out) + text[at:], len(taken)


def pseudonyms(text: Column, key: bytes) -> Column:
    """A struct of ``text`` and ``n_private``, the number of values replaced."""

    @F.arrow_udf("struct<text:string,n_private:bigint>")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            new = [(None, 0) if (t := x.as_py()) is None else pseudonymised(t, key) for x in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([t for t, _ in new], pa.string()), pa.array([n for _, n in new], pa.int64())], ["text", "n_private"]
            )

    return replace(text)


def without_private_data(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """The documents with pseudonyms in place of personal data; their other columns are unchanged."""
    rows = docs.select(F.struct("*").alias("row"), pseudonyms(F.col(text), key).alias("new"))
    return rows.select(F.col("row").withField(text, F.col("new.text")).alias("row")).select("row.*")
