"""Keyed pseudonyms for personal data that keep its format.

Numbers and dates that validate as card, account, insurance or phone numbers,
network addresses or calendar dates are permuted within their format by a Feistel
network: the result is again valid, different values stay different, and equal
values stay linked across documents. Without the key the way back is closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfold.llm.common import unused_name

ROUNDS = 10

# Kinds of private values in the order in which they are looked for.
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# Card numbers as they are written: in groups that begin like an issuer's number, or in one piece.
_CARD = (
    r"(?:[3-6]\d|2[2-7]|81|97)\d\d[ -](?:\d{4}[ -]\d{4}[ -]\d{4}|\d{6}[ -]\d{4,5}|\d{3}[ -]\d{3}[ -]\d{3}|\d{4}[ -]\d{5})"
    r"|\d{6}[ -]\d{13}|\d{13,19}"
)
_LONG_CARD = r"[3-6]\d{3}(?:[ -]\d{4}){3}[ -]\d{3}"
# Phone numbers with a country code, in any grouping; a card number after one is not part of it.
_ABROAD = (
    r"(?<![\d+])(?:\+[1-9]|00[1-9]\d{0,2}(?=[ .-]))"
    rf"(?:(?![ -](?:{_CARD})(?!\d))(?:[ ./-]?\(0\)|[ ./-]?\(?)\d(?:\)(?=[ ./-]?\d))?){{6,14}}(?!\d)"
)
# Phone numbers that begin with the 0 for calls within a country.
_TRUNK = r"(?<!\d)(?<!\d[ .-])(?:0[1-9](?:[ .-]\d\d){4}|\(?0\d{1,4}\)?[ -]\d{3,4}[ -]\d{4})(?![ .-]?\d)"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "token": r"(?<![0-9A-Za-z_-])(?:A[KS]IA[0-9A-Z]{16}(?![0-9A-Za-z])|gh[oprsu]_[0-9A-Za-z]{36,}+|sk-[0-9A-Za-z_-]{20,}+"
    r"|xox[abeoprs]-[0-9A-Za-z-]{10,}+|eyJ[0-9A-Za-z_-]{8,}+\.[0-9A-Za-z_-]{8,}+\.[0-9A-Za-z_-]*+)",
    "bearer": r"(?<![0-9A-Za-z])[Bb]earer (?=[A-Za-z._~+/-]*+\d)[0-9A-Za-z._~+/-]{16,}+=*+",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}\d\d ?[0-9A-Z]{4}(?: ?(?=[A-Z]{0,3}\d)[0-9A-Z]{4}){1,6}+(?: ?\d[0-9A-Z]{0,2})?(?![0-9A-Za-z])",
    "secret": r"(?<![0-9A-Za-z])(?=[a-fA-F]*\d)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "address6": r"(?<![0-9A-Za-z:.])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"
    r"|(?=[0-9a-fA-F:]*\d)(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6})(?![0-9A-Za-z:])",
    "insurance": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "date": r"(?<![\d.-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\d-])",
    "phone": rf"(?<![\d(])(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}(?!\d)|{_ABROAD}|{_TRUNK}",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
}


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _let(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _feistel(key: str, kind: str, a: str, b: str, size_a: str, size_b: str) -> str:
    """A keyed permutation of pairs (a, b) with a < size_a and b < size_b, as a struct."""
    mixed = (
        f"CAST(conv(substr(sha2(concat_ws(':', {key}, '{kind}', {size_a}, {size_b}, r, IF(r % 2 = 0, s.b, s.a)),"
        " 256), 1, 15), 16, 10) AS BIGINT)"
    )
    return f"""aggregate(
        sequence(1, {ROUNDS}),
        named_struct('a', CAST({a} AS BIGINT), 'b', CAST({b} AS BIGINT)),
        (s, r) -> named_struct(
            'a', IF(r % 2 = 0, (s.a + {mixed}) % {size_a}, s.a),
            'b', IF(r % 2 = 0, s.b, (s.b + {mixed}) % {size_b})
        ))"""


def _digits(key: str, kind: str, digits: str) -> str:
    """The digit string ``digits`` (a name) permuted among those of its length."""
    half, rest = f"(length({digits}) div 2)", f"(length({digits}) - length({digits}) div 2)"
    size = "CAST(power(10, {}) AS BIGINT)"
    pair = _feistel(
        key, kind, f"substr({digits}, 1, {half})", f"substr({digits}, {half} + 1)", size.format(half), size.format(rest)
    )
    return _let(pair, "f", f"concat(lpad(f.a, {half}, '0'), lpad(f.b, {rest}, '0'))")


def _refill(value: str, digits: str, kind: str = "[0-9]") -> str:
    """``value`` with its digits, or characters of another ``kind``, replaced in turn by ``digits``."""
    return f"""aggregate(
        split({value}, ''), named_struct('text', '', 'n', 1),
        (s, c) -> IF(c RLIKE '{kind}',
            named_struct('text', concat(s.text, substr({digits}, s.n, 1)), 'n', s.n + 1),
            named_struct('text', concat(s.text, c), 'n', s.n)),
        s -> s.text)"""


_COUNTRY = "^(00)?(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
_AMERICAN = r"^(\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}$"
# Notations of dates by what separates their parts; of two, the first that makes a date counts.
DATE_FORMS = [("-", "yyyy-MM-dd"), ("/", "dd/MM/yyyy"), ("/", "MM/dd/yyyy"), (".", "dd.MM.yyyy")]


def _account_rest(account: str) -> str:
    """The remainder by 97 of an international account number; 1 if its check digits fit."""
    moved = f"regexp_replace(concat(substr({account}, 5), left({account}, 4)), ' ', '')"
    return f"""aggregate(split({moved}, ''), 0, (r, c) -> CASE
        WHEN c = '' THEN r
        WHEN c RLIKE '[0-9]' THEN (r * 10 + CAST(c AS INT)) % 97
        ELSE (r * 100 + ascii(c) - 55) % 97 END)"""


def _date(key: str, form: str) -> str:
    """A date permuted among the 65,536 days around it (for most dates 1900 to 2079)."""
    day = f"datediff(try_to_date(m, '{form}'), DATE'1900-01-01')"
    pair = _feistel(key, "date", "(pmod(d, 65536) div 256)", "(pmod(d, 65536) % 256)", "256", "256")
    moved = "date_add(DATE'1900-01-01', CAST(d - pmod(d, 65536) + f.a * 256 + f.b AS INT))"
    return _let(day, "d", _let(pair, "f", f"date_format({moved}, '{form}')"))


def _replacements(key: str) -> dict[str, str]:
    """Per kind, the SQL that makes the pseudonym of the value ``m``."""
    number = r"regexp_replace(m, '[^0-9]', '')"
    check = "concat(p, filter(sequence(0, 9), x -> luhn_check(concat(p, x)))[0])"
    card = _let(_digits(key, "card", "n"), "p", _refill("m", check))
    card = _let("substr(n, 1, length(n) - 1)", "n", card)
    # The country code, or the 0 that stands for it, stays.
    code = f"length(regexp_extract(q, IF(m RLIKE '^([+]|00)', '{_COUNTRY}', IF(length(q) = 10 AND m RLIKE {_literal(_AMERICAN)}, '^', '^0')), 0))"
    phone = _let(
        code,
        "k",
        _let("substr(q, k + 1)", "n", _let(_digits(key, "phone", "n"), "p", _refill("m", "concat(left(q, k), p)"))),
    )
    octet = lambda i: f"CAST(split(m, '[.]')[{i}] AS INT)"
    pair = _feistel(key, "address", f"{octet(0)} * 256 + {octet(1)}", f"{octet(2)} * 256 + {octet(3)}", "65536", "65536")
    hashed = f"sha2(concat_ws(':', {key}, 'KIND', lower(m)), 512)"
    secret = f"substr({hashed.replace('KIND', 'secret')}, 1, length(m))"
    token, bearer = (
        f"substr(repeat({hashed.replace('KIND', 'token')}, length(m) div 128 + 1), 1, length(m) - {kept})" for kept in (4, 7)
    )
    checked = f"concat(left(a, 2), lpad(98 - {_account_rest('a')}, 2, '0'), substr(a, 5))"
    account = _let(f"concat(left(m, 2), '00', {_refill('substr(m, 5)', 'p')})", "a", checked)
    hexadecimal = _refill("m", "p", "[0-9a-fA-F]")
    return {
        "email": f"concat('user', substr({hashed.replace('KIND', 'email')}, 1, 16), '@example.com')",
        "token": f"concat(left(m, 4), IF(m = upper(m), upper({token}), {token}))",
        "bearer": f"concat(left(m, 7), {bearer})",
        "account": _let(r"regexp_replace(substr(m, 5), '[^0-9]', '')", "n", _let(_digits(key, "account", "n"), "p", account)),
        "address6": _let(hashed.replace("KIND", "address6"), "p", hexadecimal),
        "insurance": _let(number, "n", _let(_digits(key, "insurance", "n"), "p", _refill("m", "p"))),
        "secret": f"IF(m = upper(m), upper({secret}), {secret})",
        "address": _let(pair, "f", "concat_ws('.', f.a div 256, f.a % 256, f.b div 256, f.b % 256)"),
        "date": "CASE " + " ".join(f"WHEN contains(m, '{x}') AND try_to_date(m, '{form}') IS NOT NULL THEN {_date(key, form)}" for x, form in DATE_FORMS) + " END",
        "phone": _let(number, "q", phone),
        "card": _let(number, "n", card),
    }


# What a value of a kind must meet besides its pattern.
VALID = {
    "account": f"{_account_rest('m')} = 1",
    "card": "luhn_check(regexp_replace(m, '[^0-9]', ''))",
    "date": "coalesce(" + ", ".join(f"try_to_date(m, '{form}')" for _, form in DATE_FORMS) + ") IS NOT NULL",
}


def _cards(text: str) -> str:
    """The valid card numbers in ``text``, also those that stand next to other numbers.

    A run of digit groups can hold a card number anywhere, so the usual forms are
    tried from every group on. Runs in other groupings count as a whole.
    """
    valid = lambda found: f"filter({found}, m -> {VALID['card']})"
    at_any_group = lambda form: f"regexp_extract_all({text}, {_literal(rf'(?<!\d)(?=({form})(?!\d))')}, 1)"
    usual = valid(f"concat({at_any_group(_CARD)}, {at_any_group(_LONG_CARD)})")
    others = lambda rest: valid(f"regexp_extract_all({rest}, {_literal(PATTERNS['card'])}, 0)")
    without = f"IF(size(u) = 0, {text}, regexp_replace({text}, {_any_of('u')}, '#'))"
    both = _let(usual, "u", f"array_distinct(concat(u, {others(without)}))")
    return f"IF({text} RLIKE {_literal(PATTERNS['card'])}, {both}, CAST(array() AS array<string>))"


def _any_of(numbers: str) -> str:
    """A pattern for the listed numbers, which are digits, spaces and hyphens."""
    return rf"concat('(?<!\\d)(?:', array_join({numbers}, '|'), ')(?!\\d)')"


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace private values in ``text`` and add ``pseudonyms`` to every row of ``docs``.

    ``pseudonyms`` lists the kind and the pseudonym of every value in text
    order. Card and account numbers keep valid check digits, phone numbers their
    country code, dates their notation (day before month where both are possible). Long numbers that fail the check and text that
    only looks like a date are not private and stay. Mail addresses,
    addresses of version 6, access tokens and hexadecimal secrets get a keyed hash in
    their form. Null and empty texts stay as they are, with an empty list. Only
    built-in functions run, row by row. An input column named ``pseudonyms`` is
    replaced.
    """
    keyed = _literal(key)
    before, after = (
        "|".join(f"(?:{PATTERNS[kind]})" for kind in kinds) for kinds in ([k for k in PATTERNS if k not in ("phone", "card")], ["phone"])
    )
    kinds = " ".join(
        f"WHEN m RLIKE {_literal(f'^(?:{p})$')} THEN {f'IF({VALID[kind]}, {_literal(kind)}, NULL)' if kind in VALID else _literal(kind)}"
        for kind, p in PATTERNS.items()
    )
    made = " ".join(f"WHEN '{kind}' THEN {sql}" for kind, sql in _replacements(keyed).items())
    found, pattern = unused_name(docs, "_found"), unused_name(docs, "_pattern")
    rest = [c for c in docs.columns if c.lower() != "pseudonyms"]
    matches = f"""transform(
        transform(regexp_extract_all({text}, {pattern}, 0), m -> struct(CASE {kinds} END AS kind, m AS m)),
        v -> struct(v.kind AS kind, {_let('v.m', 'm', f'CASE v.kind {made} ELSE m END')} AS pseudonym))"""
    # Most texts have neither digit nor @; they skip the slower patterns.
    any_kind = _let(
        _cards(text),
        "c",
        f"IF(size(c) = 0, {_literal(f'{before}|{after}')}, concat({_literal(f'{before}|')}, {_any_of('c')}, {_literal(f'|{after}')}))",
    )
    listed = docs.select(*rest, F.expr(f"CASE WHEN {text} RLIKE '[0-9@]' THEN {any_kind} END").alias(pattern))
    listed = listed.withColumn(found, F.expr(f"CASE WHEN {pattern} IS NOT NULL THEN {matches} END"))
    filled = f"""CASE WHEN size({found}) > 0 THEN array_join(zip_with(
        split({text}, {pattern}, -1), {found}, (b, p) -> concat(b, coalesce(p.pseudonym, ''))), '')
        ELSE {text} END"""
    kept = F.expr(f"coalesce(filter({found}, p -> p.kind IS NOT NULL), array())")
    return listed.withColumns({text: F.expr(filled), "pseudonyms": kept}).drop(found, pattern)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of this session; set it to keep pseudonyms from being recomputed by others."""
    return spark.conf.get("spark.fleetfold.pseudonymKey", "fleetfold")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its private values replaced, and the pseudonyms in it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, pseudonym_key(spark))
