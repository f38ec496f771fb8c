"""Parse numbers from user input and JSON, and format numbers for display."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    concat,
    expr,
    floor,
    from_json,
    get,
    lit,
    log2,
    lpad,
    ltrim,
    regexp_extract,
    sequence,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

_LEADING_NUMBER_PATTERN = r"^[\p{IsWhite_Space}\x{FEFF}]*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end_of_body"
_LIMB, _LIMBS = 10**18, 18


def parse_leading_number(text: Column | str) -> Column:
    """Parse the decimal number at the start of ``text`` ('12abc' gives 12), or return 0 if there is none."""
    number = regexp_extract(text, _LEADING_NUMBER_PATTERN, 1).try_cast("double")
    return coalesce(number, lit(0.0))


def _format_large_double(magnitude: Column) -> Column:
    """Format a large double exactly (up to 309 digits) by repeatedly doubling its mantissa in 18-digit limbs."""

    def double_limbs(limbs: Column, _: Column) -> Column:
        carry_out = transform(limbs, lambda limb: (limb >= _LIMB // 2).cast("long"))
        carry_in = array_append(F.slice(carry_out, 2, _LIMBS - 1), lit(0))
        return zip_with(limbs, carry_in, lambda limb, carry: 2 * limb % _LIMB + carry)

    exponent = floor(log2(magnitude)) - 56
    zeros = array_repeat(lit(0).cast("long"), _LIMBS - 1)
    mantissa_limbs = array_append(
        zeros, (magnitude / F.pow(lit(2), exponent)).cast("long")
    )
    limbs = aggregate(sequence(lit(1), exponent), mantissa_limbs, double_limbs)
    return ltrim(
        array_join(
            transform(limbs, lambda limb: lpad(limb.cast("string"), 18, "0")), ""
        ),
        lit("0"),
    )


def format_ratio(ratio: Column) -> Column:
    """Format a ratio with two decimal places and an 'x' suffix, rounding from its exact binary value.

    ``round`` and ``format_string`` start from the shortest decimal representation instead, so they
    would format 1.005, which is stored as 1.00499..., as 1.01.
    """
    magnitude = F.abs(ratio)
    # Scaling by a power of two is exact, and 60 bits represent every fraction near a rounding boundary.
    fraction = (magnitude % 1 * 2.0**60).cast("long").cast("decimal(19, 0)")
    hundredths = call_function("div", fraction * 100 + 2**59, lit(2**60))
    integer_part = when(
        magnitude < _LIMB,
        (floor(magnitude) + (hundredths == 100).cast("long")).cast("string"),
    )
    digits = concat(
        integer_part.otherwise(_format_large_double(magnitude)),
        lit("."),
        lpad((hundredths % 100).cast("string"), 2, "0"),
    )
    formatted = when(magnitude < float("inf"), digits).otherwise(
        magnitude.cast("string")
    )
    return concat(when(ratio < 0, "-").otherwise(""), formatted, lit("x"))


def parse_json_object(body: Column | str, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields into a struct of variants, or null unless ``body`` is a single JSON object.

    ``from_json`` ignores trailing content, so the body is wrapped in an array that ends with a sentinel
    containing the body's hash. The sentinel is the second element only if the body is one complete value.
    """
    body_hash = xxhash64(body).cast("string")
    wrapped = concat(
        lit("["), body, lit(f',{{"{_END_SENTINEL}":'), body_hash, lit("}]")
    )
    fields_ddl = ", ".join(
        f"`{name}` VARIANT" for name in [*field_names, _END_SENTINEL]
    )
    parsed = from_json(wrapped, f"ARRAY<STRUCT<{fields_ddl}>>", _STRICT_JSON_OPTIONS)

    def extract_single_value(values: Column) -> Column:
        return when(to_json(get(values, 1)[_END_SENTINEL]) == body_hash, get(values, 0))

    # Bind the parsed array to a lambda variable so that from_json is evaluated only once.
    return get(transform(array(parsed), extract_single_value), 0)


def parse_json_number(variant_col: str) -> Column:
    """Cast a variant to a double if it is a finite, unquoted number; otherwise return null.

    ``to_json`` quotes strings and infinities, so only finite numbers cast successfully.
    """
    return expr(f"try_cast(to_json({variant_col}) AS DOUBLE)")
