"""Finding and masking personal data with patterns, checksums and context words.

Patterns propose spans, checks of their digits confirm them, and words shortly before a span
raise its score. Kinds that no check can confirm, such as passwords, are accepted only with such
words. Everything is a Spark SQL expression over the whole text. Patterns start only
where a run of their characters starts and never step back into it, so that a very long run
takes time in proportion to its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of an account number by its country. Spaces and further words may follow it, so only
# the length tells where it ends.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
# Numbers of other countries end with the last whole word that can belong to them.
IBAN = "|".join([
    *(f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items()),
    f"(?!{'|'.join(IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}",
])

# Kind: pattern, a character that each match holds ('' for none), check of a match, context words.
# Java syntax. The order of kinds orders spans that start together.
KINDS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", "true", "mail|contact|write",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".",
        "forall(split(span.value, '[.]'), p -> length(ltrim('0', p)) <= 3 AND int('0' || right(ltrim('0', p), 3)) <= 255)",
        r"\bip\b|host|server|address",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++", "",
        "length(translate(span.value, ' -', '')) BETWEEN 14 AND 19 AND {luhn} % 10 = 0",
        "card|visa|credit|debit",
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]", "+",
        "length(translate(span.value, '+ ().-', '')) BETWEEN 10 AND 15",
        "phone|call|tel|mobile|fax",
    ),
    "iban": (
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])", "",
        "{mod97} = 1", "iban|account|bank|transfer",
    ),
}
BASE_KINDS = ("email", "ip", "card", "phone")
# Kinds without a check that could confirm them, as above.
UNCONFIRMED_KINDS = {
    # Never issued: areas 000, 666 and from 900, group 00 and serial 0000.
    "social_security": (
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "-", "true", r"\bssn\b|social security|taxpayer",
    ),
    "local_phone": (
        r"(?<![0-9+().-])(?<![0-9)] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])", "", "true",
        r"phone|\bcall\b|\btel\b|mobile|\bfax\b",
    ),
    "secret": (
        r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{8,}+", "", "span.value rlike '[0-9]' AND span.value rlike '[A-Za-z]'",
        r"passw(?:or)?d|secret|\btoken\b|(?:api|access|private)[ _-]?key",
    ),
}
CONTEXT_CHARS = 40
# Spans start at the first score if a check confirms them and at the second if none can; context adds the third.
CONFIRMED, UNCONFIRMED, WITH_CONTEXT = 0.7, 0.5, 0.25

# Sum of a card number's digits, every second one from the right doubled and its digits added.
LUHN = """aggregate(transform(split(reverse(translate(span.value, ' -', '')), ''), (d, i) ->
    int('0' || d) * (1 + i % 2) - if(i % 2 = 1 AND int('0' || d) > 4, 9, 0)), 0, (sum, d) -> sum + d)"""
# Rest of an account number whose first four characters go last and whose letters count from 10.
MOD97 = """aggregate(split(substr(translate(span.value, ' ', ''), 5) || left(span.value, 4), ''), 0, (rest, c) ->
    CASE WHEN c = '' THEN rest WHEN c < 'A' THEN (rest * 10 + int(c)) % 97
         ELSE (rest * 100 + ascii(c) - 55) % 97 END)"""


# Matches stand between marks, so every second part is one. Summing up lengths gives their places.
PLACED = """aggregate(split(regexp_replace({text}, r'{pattern}', '\x01$0\x01'), '\x01'),
    struct(0 AS at, false AS inside, CAST(array() AS array<struct<start: int, value: string>>) AS found),
    (seen, part) -> struct(seen.at + length(part) AS at, NOT seen.inside AS inside,
        if(seen.inside, seen.found || array(struct(seen.at AS start, part AS value)), seen.found) AS found),
    seen -> seen.found)"""
SPANS = """transform(filter({found}, span -> {check}), span -> struct(
    span.start AS start, {order} AS kind_order, '{kind}' AS kind,
    span.start + length(span.value) AS end, span.value AS value,
    if(lower(substr({text}, greatest(span.start - {reach}, 0) + 1, least(span.start, {reach})))
        rlike r'{context}', {score} + {with_context}, {score}) AS score))"""


def _spans_of(kind: str, text: str, least_score: float) -> str:
    """SQL for the matches of one kind that reach a score."""
    every = KINDS | UNCONFIRMED_KINDS
    pattern, holds, check, context = every[kind]
    score = CONFIRMED if kind in KINDS else UNCONFIRMED
    found, needed = PLACED.format(text=text, pattern=pattern), []
    if holds:
        needed.append(f"contains({text}, '{holds}')")
    if score < least_score:
        # Without a context word anywhere, no match can reach the score.
        needed.append(f"lower({text}) rlike r'{context}'")
    if needed:
        found = f"if({' AND '.join(needed)}, {found}, array())"
    spans = SPANS.format(
        found=found, check=check.format(luhn=LUHN, mod97=MOD97) if "{luhn}" in check or "{mod97}" in check else check, text=text,
        kind=kind, order=list(every).index(kind), reach=CONTEXT_CHARS, context=context, score=score, with_context=WITH_CONTEXT,
    )
    return f"filter({spans}, span -> span.score >= {least_score})" if score < least_score else spans


def find_spans(df: DataFrame, text: str = "text", least_score: float = CONFIRMED) -> DataFrame:
    """Add ``spans``: start, kind_order, kind, end, value and score of each find, in order.

    Finds below ``least_score`` are left out: by default those that neither a check nor a word
    before them supports. Places are code points of the whole text, ends exclusive. Matches of one kind don't
    overlap, those of several kinds may. A text that is null, empty or free of personal data
    has an empty array. Other columns pass through; a column named ``spans`` is replaced.
    """
    source = "__text"
    while source in df.columns:
        source = f"_{source}"
    # A text may hold the mark itself; another control character takes its place for the search.
    marked = df.withColumn(source, F.translate(F.coalesce(F.col(text), F.lit("")), "\x01", "\x02"))
    every = ", ".join(_spans_of(kind, source, least_score) for kind in [*KINDS, *UNCONFIRMED_KINDS])
    return marked.withColumn("spans", F.expr(f"array_sort(concat({every}))")).drop(source)


def span_list(kinds: tuple[str, ...] = (*KINDS, *UNCONFIRMED_KINDS)) -> str:
    """SQL for the ``kind:start:end`` of a row's spans of some kinds, comma-joined."""
    listed = ", ".join(f"'{kind}'" for kind in kinds)
    return f"""array_join(transform(filter(spans, span -> span.kind IN ({listed})),
        span -> span.kind || ':' || span.start || ':' || span.end), ',')"""


def mask(df: DataFrame, text: str = "text", least_score: float = CONFIRMED) -> DataFrame:
    """``df`` with each find of at least ``least_score`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping finds become one mask, named for the first. A null text stays null.
    """
    spans = "__spans"
    masked = f"""aggregate({spans}, struct(0 AS at, CAST(array() AS array<string>) AS parts),
        (done, span) -> struct(greatest(done.at, span.end) AS at,
            if(span.start >= done.at, done.parts || array(
                substr({{text}}, done.at + 1, span.start - done.at), '[' || upper(span.kind) || ']'), done.parts) AS parts),
        done -> array_join(done.parts, '') || substr({{text}}, done.at + 1))"""
    column = f"`{text}`"
    found = find_spans(df.drop(spans).withColumn("__kept", F.struct("*")), text, least_score).select("__kept", F.col("spans").alias(spans))
    rows = found.select("__kept.*", spans)
    return rows.withColumn(text, F.expr(f"if(size({spans}) = 0, {column}, {masked.format(text=column)})")).select(df.columns)
