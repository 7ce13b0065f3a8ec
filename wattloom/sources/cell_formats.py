"""Render spreadsheet numbers using their format codes, with English month and day names and separators."""

import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

# Built-in ECMA-376 format codes, which workbooks can reference by ID without defining them.
BUILT_IN_FORMATS = {
    1: "0",
    2: "0.00",
    3: "#,##0",
    4: "#,##0.00",
    9: "0%",
    10: "0.00%",
    11: "0.00E+00",
    12: "# ?/?",
    13: "# ??/??",
    14: "mm-dd-yy",
    15: "d-mmm-yy",
    16: "d-mmm",
    17: "mmm-yy",
    18: "h:mm AM/PM",
    19: "h:mm:ss AM/PM",
    20: "h:mm",
    21: "h:mm:ss",
    22: "m/d/yy h:mm",
    37: "#,##0 ;(#,##0)",
    38: "#,##0 ;[Red](#,##0)",
    39: "#,##0.00;(#,##0.00)",
    40: "#,##0.00;[Red](#,##0.00)",
    45: "mm:ss",
    46: "[h]:mm:ss",
    47: "mmss.0",
    48: "##0.0E+0",
}

_SECTION = re.compile(r'(?:\A|;)((?:"[^"]*"|\\.|[^;])*)')
_TOKEN = re.compile(
    r'"[^"]*"|[\\_*].|\[[^]]*]|general|am/pm|e[+-]0+|s+\.0+|([ymdhs])\1*|.',
    re.IGNORECASE | re.DOTALL,
)
_TIME_TOKEN = re.compile(r"[ymdhs]|\[(h+|m+|s+)]", re.IGNORECASE)
_CONDITION = re.compile(r"\[([<>=]+) *(-?\d*\.?\d+)]")
_FRACTION = re.compile(r"([0#?]+)/([1-9]\d*|[0#?]+)")

# Maps each digit placeholder to its padding when there is no digit at that position.
_FILLERS = {"0": "0", "#": "", "?": " "}


def format_cell_number(
    stored: str, format_code: str, use_1904_epoch: bool = False
) -> str:
    """Apply a format code to a stored number, falling back to the stored text if no section matches."""
    value = Decimal(stored)
    tokens, show_sign = _select_format_section(value, format_code)
    if any(map(_TIME_TOKEN.match, tokens)):
        return (
            _format_datetime(value, tokens, use_1904_epoch)
            if 0 <= value < 2_900_000
            else stored
        )
    formatted = _format_fraction(abs(value), tokens) or _format_digits(
        abs(value), tokens, stored.lstrip("-")
    )
    return (
        "-" + formatted
        if value < 0 and show_sign and re.search("[1-9]", formatted)
        else formatted
    )


def _select_format_section(value: Decimal, format_code: str) -> tuple[list[str], bool]:
    """Return the tokens of the first section matching ``value``, and whether to show a minus sign.

    Without explicit conditions, sections apply to positive, negative and remaining values, in that order. A section
    that matches only negative values supplies its own sign notation.
    """
    sections = [
        [token[0] for token in _TOKEN.finditer(section)]
        for section in _SECTION.findall(format_code)[:3]
    ]
    explicit_conditions = [
        next(filter(_CONDITION.match, tokens), "") for tokens in sections
    ]
    default_conditions = (
        [""],
        ["[>=0]", "" if explicit_conditions[0] else "[<0]"],
        ["[>0]", "[<0]", ""],
    )[len(sections) - 1]
    for tokens, explicit, default in zip(
        sections, explicit_conditions, default_conditions
    ):
        condition = _CONDITION.match(explicit or default)
        if not condition:
            return tokens, True
        operator = condition[1]
        threshold = Decimal(condition[2])
        if (
            "<" if value < threshold else ">" if value > threshold else "="
        ) in operator:
            return tokens, ">" in operator or threshold > 0 or (
                threshold == 0 and "=" in operator
            )
    return ["General"], True


def _render_literal(token: str) -> str:
    """Return the display text of a literal token. Colours and fill characters render as empty strings."""
    if len(token) == 1:
        return token
    if token.startswith("[$"):
        return token[2:-1].partition("-")[0]
    return {'"': token[1:-1], "\\": token[1], "_": " "}.get(token[0], "")


def _format_digits(value: Decimal, tokens: list[str], general_text: str) -> str:
    decimal_pos = tokens.index(".") if "." in tokens else len(tokens)
    digit_positions = [pos for pos, token in enumerate(tokens) if token in _FILLERS]
    rendered = [
        general_text if token.lower() in ("general", "@") else _render_literal(token)
        for token in tokens
    ]
    if not digit_positions:
        return "".join(rendered)
    integer_positions = [pos for pos in digit_positions if pos < decimal_pos]
    fraction_positions = [pos for pos in digit_positions if pos > decimal_pos]
    comma_positions = [
        pos
        for pos, token in enumerate(tokens)
        if token == "," and pos > digit_positions[0]
    ]
    value = value.scaleb(
        2 * tokens.count("%")
        - 3 * sum(pos > digit_positions[-1] for pos in comma_positions)
    )

    for pos, token in enumerate(tokens):
        if re.match("e[+-]", token, re.IGNORECASE):
            magnitude = (
                Context(len(digit_positions), ROUND_HALF_UP).plus(value).adjusted()
                if value
                else 0
            )
            exponent = magnitude - magnitude % max(len(integer_positions), 1)
            sign = "-" if exponent < 0 else token[1].strip("-")
            value, rendered[pos] = (
                value.scaleb(-exponent),
                f"{token[0]}{sign}{abs(exponent):0{len(token) - 2}}",
            )

    rounded = value.quantize(
        Decimal(1).scaleb(-len(fraction_positions)),
        context=Context(1000, ROUND_HALF_UP),
    )
    integer_part, _, fraction_part = f"{rounded:f}".partition(".")
    integer_part = integer_part.lstrip("0")
    fraction_part = fraction_part.rstrip("0")
    if integer_part and any(pos < digit_positions[-1] for pos in comma_positions):
        integer_part = f"{int(integer_part):,}"
    for pos in comma_positions:
        rendered[pos] = ""
    for pos in reversed(integer_positions):
        integer_part, rendered[pos] = (
            integer_part[:-1],
            integer_part[-1:] or _FILLERS[tokens[pos]],
        )
    for pos in fraction_positions:
        fraction_part, rendered[pos] = (
            fraction_part[1:],
            fraction_part[:1] or _FILLERS[tokens[pos]],
        )
    rendered.insert(min(digit_positions[0], decimal_pos), integer_part)
    return "".join(rendered)


def _format_fraction(value: Decimal, tokens: list[str]) -> str | None:
    """Format ``value`` as the nearest fraction, or return ``None`` if the tokens are not a fraction format.

    The denominator is either fixed by the format or limited by its number of placeholders.
    """
    match = _FRACTION.search(
        "".join(token if len(token) == 1 else " " for token in tokens)
    )
    if not match:
        return None
    (numerator_format, denominator_format), prefix_tokens = (
        match.groups(),
        tokens[: match.start()],
    )
    nearest = Fraction(value).limit_denominator(10 ** len(denominator_format) - 1)
    denominator = (
        nearest.denominator
        if denominator_format[0] in _FILLERS
        else int(denominator_format)
    )
    numerator = int((value * denominator).to_integral_value(ROUND_HALF_UP))
    is_mixed = any(token in _FILLERS for token in prefix_tokens)
    integer_part, numerator = (
        divmod(numerator, denominator) if is_mixed else (0, numerator)
    )
    fraction_text = f"{str(numerator).rjust(numerator_format.count('?'))}/{str(denominator).ljust(denominator_format.count('?'))}"
    if is_mixed and not numerator:
        # The fraction is replaced with spaces, so the integer part must be shown even if it is zero.
        (
            prefix_tokens[
                max(pos for pos, token in enumerate(prefix_tokens) if token in _FILLERS)
            ],
            fraction_text,
        ) = "0", " " * len(fraction_text)
    return (
        _format_digits(Decimal(integer_part), prefix_tokens, str(integer_part))
        + fraction_text
        + "".join(map(_render_literal, tokens[match.end() :]))
    )


def _format_datetime(days: Decimal, tokens: list[str], use_1904_epoch: bool) -> str:
    codes = [token.lower() for token in tokens]
    decimals = max(
        len(code.partition(".")[2]) if code[0] == "s" else 0 for code in codes
    )
    seconds = (days * 86_400).quantize(Decimal(1).scaleb(-decimals), ROUND_HALF_UP)
    # The default 1900 date system incorrectly treats 1900 as a leap year.
    epoch = (
        datetime(1904, 1, 1)
        if use_1904_epoch
        else datetime(1899, 12, 31 if days < 60 else 30)
    )
    timestamp = epoch + timedelta(microseconds=int(seconds * 10**6))
    units = {
        pos: code.strip("[]")[0]
        for pos, code in enumerate(codes)
        if _TIME_TOKEN.match(code)
    }

    def render_token(pos: int, code: str) -> str:
        if pos not in units:
            return (
                ("AM", "PM")[timestamp.hour // 12]
                if code == "am/pm"
                else _render_literal(tokens[pos])
            )
        unit = units[pos]
        width = len(code.strip("[]").partition(".")[0])
        if code[0] == "[":
            return f"{int(seconds) // 60 ** 'smh'.index(unit):0{width}}"
        if unit == "y":
            return f"{timestamp:%y}" if width < 3 else f"{timestamp:%Y}"
        if width > 2 and unit in "md":
            name = f"{timestamp:%B}" if unit == "m" else f"{timestamp:%A}"
            return name[:3] if width == 3 else name
        unit_context = "".join(
            units[other_pos] if other_pos != pos else "_" for other_pos in units
        )
        month_or_minute = (
            timestamp.minute
            if "h_" in unit_context or "_s" in unit_context
            else timestamp.month
        )
        hour = (timestamp.hour - 1) % 12 + 1 if "am/pm" in codes else timestamp.hour
        number = {
            "m": month_or_minute,
            "d": timestamp.day,
            "h": hour,
            "s": timestamp.second,
        }[unit]
        return f"{number:0{min(width, 2)}}" + (
            f"{seconds % 1:f}"[1:] if "." in code else ""
        )

    return "".join(render_token(pos, code) for pos, code in enumerate(codes))
