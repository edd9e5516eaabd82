"""Format-preserving pseudonyms for personal data, built from SQL functions.

Card numbers, phone numbers, national ids, network addresses and dates are
checked for validity and then permuted within their own format by a keyed
Feistel network: a valid card number becomes another valid card number, a date
another date of its century. The permutation depends only on the key and the
value, so equal values stay linked across documents and different values stay
apart. Mail addresses and access secrets, which have no numeric format, get
keyed-hash pseudonyms of the same shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.lets import let

ROUNDS = 8
KEY_CONF = "spark.pitchlake.pseudonymKey"

MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?"
SECRET = (r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|(?i:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}"
          r"[\"']?[A-Za-z0-9/+_-]{8,})")
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
_YEAR, _PART = r"(?:19|20)\d\d", r"(?:0?[1-9]|[12]\d|3[01])"
DATE = (rf"(?:(?<!\d){_YEAR}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!\d)|(?<!\d)(?<!\d[/.])(?:"
        rf"{_YEAR}/{_PART}/{_PART}|{_YEAR}\.{_PART}\.{_PART}|{_PART}/{_PART}/{_YEAR}|{_PART}\.{_PART}\.{_YEAR})(?![/.]?\d))")
NATIONAL_ID = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"(?<!\d)(?:\+1[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)"
# A run of digit groups, up to the next value of another kind; card numbers are looked for in it.
CARDS = rf"(?<!\d)\d(?:(?:[ -](?!{DATE}|{NATIONAL_ID}|{PHONE}))?\d){{12,}}+"
PERSONAL = "|".join([MAIL, SECRET, ADDRESS, DATE, NATIONAL_ID, PHONE, CARDS])


def _permuted(left: Column, right: Column, lefts: Column, rights: Column, tweak: str) -> Column:
    """Permute the pair (left, right) within ``lefts`` x ``rights`` values; returns a struct (l, r)."""
    def noise(half: Column, turn: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(tweak), lefts, rights, turn, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def turn(pair: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(((pair["l"] + noise(pair["r"], i, lefts)) % lefts).alias("l"), pair["r"].alias("r"))) \
            .otherwise(F.struct(pair["l"].alias("l"), ((pair["r"] + noise(pair["l"], i, rights)) % rights).alias("r")))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by those of ``digits``."""
    chars = F.split(value, "")
    before = lambda i: F.length(_digits(F.substring(value, 1, i + 1)))
    return F.array_join(F.transform(chars, lambda c, i: F.when(
        c.rlike(r"\d"), F.substring(digits, before(i), F.lit(1))).otherwise(c)), "")


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits with every second one doubled, the last one single."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, i: (
        c.cast("int") * (i % 2 + 1)) - F.when((i % 2 == 1) & (c.cast("int") > 4), 9).otherwise(0)), F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: str) -> Column:
    """Another valid card number for a valid one."""
    def renamed(digits: Column) -> Column:
        half = F.floor((F.length(digits) - 1) / 2).cast("int")
        rest = F.length(digits) - 1 - half
        power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
        pair = _permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), power(half), power(rest), key)
        body = let(pair, lambda p: F.concat(_padded(p["l"], half), _padded(p["r"], rest), F.lit("0")))
        return let(body, lambda b: _refilled(value, F.concat(
            F.substring(b, F.lit(1), F.length(b) - 1), ((10 - _luhn_sum(b) % 10) % 10).cast("string"))))
    return let(_digits(value), renamed)


def _cards(run: Column, key: str) -> Column:
    """``run`` with its card numbers replaced, and how many there were; returns a struct (text, n).

    A card number is the longest stretch of whole digit groups, from the left,
    that has 13 to 19 digits and a right check digit. Groups beside it, such as
    a security code or an expiry date, stay.
    """
    def replaced(groups: Column) -> Column:
        stretch = lambda i, j: F.array_join(F.slice(groups, i + 1, j - i + 1), "")
        valid = lambda digits: F.when(F.length(digits).between(13, 19), _luhn_sum(digits) % 10 == 0).otherwise(False)

        def step(done: Column, i: Column) -> Column:
            state = lambda text, n, after: F.struct(F.concat(done["text"], text).alias("text"), (done["n"] + n).alias("n"), after.alias("after"))
            ends = F.filter(F.sequence(i, F.least(i + 18, F.size(groups) - 1)), lambda j: let(_digits(stretch(i, j)), valid))
            return F.when(i < done["after"], done).otherwise(let(F.array_max(ends), lambda j: F.when(
                j.isNull(), state(F.get(groups, i), 0, i + 1)).otherwise(state(let(stretch(i, j), lambda v: _card(v, key)), 1, j + 1))))

        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"), F.lit(0).alias("after"))
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), start, step, lambda done: F.struct(done["text"], done["n"]))
    return let(F.split(run, "(?=[ -])"), replaced)


def _phone(value: Column, key: str) -> Column:
    # Area codes and exchanges from 200 up are the ones in use; they and the lower ones are each permuted among themselves.
    first = lambda code: F.when(code < 200, 0).otherwise(200)
    size = lambda code: F.when(code < 200, 200).otherwise(800)

    def renamed(digits: Column) -> Column:
        area, exchange, line = (F.substring(digits, *at).cast("long") for at in ((-10, 3), (-7, 3), (-4, 4)))
        pair = _permuted(area - first(area), (exchange - first(exchange)) * 10000 + line, size(area), size(exchange) * 10000, key)
        new = let(pair, lambda p: F.concat(_padded(p["l"] + first(area), 3), _padded(p["r"] + first(exchange) * 10000, 7)))
        return _refilled(value, F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), new))
    return let(_digits(value), renamed)


def _national_id(value: Column, key: str) -> Column:
    area, group, serial = (F.substring(value, *at).cast("long") for at in ((1, 3), (5, 2), (8, 4)))
    pair = _permuted(area - 1, (group - 1) * 9999 + serial - 1, F.lit(899), F.lit(99 * 9999), key)
    new = let(pair, lambda p: F.concat_ws("-", _padded(p["l"] + 1, 3), _padded(F.floor(p["r"] / 9999) + 1, 2), _padded(p["r"] % 9999 + 1, 4)))
    return F.when(area.between(1, 899) & (group > 0) & (serial > 0), new).otherwise(value)


def _address(value: Column, key: str) -> Column:
    def renamed(part: Column) -> Column:
        byte = lambda i: F.get(part, F.lit(i)).cast("long")
        pair = _permuted(byte(0) * 256 + byte(1), byte(2) * 256 + byte(3), F.lit(65536), F.lit(65536), key)
        return let(pair, lambda p: F.concat_ws(".", F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256))
    return let(F.split(value, r"\."), renamed)


def _date(value: Column, key: str) -> Column:
    """Another day of the same century, written like ``value``.

    With the year last, slashes put the month first and dots the day. Where only
    the other order gives a day, the new day of the month is also over 12, so that
    it cannot be read as a different date.
    """
    def renamed(parts: Column) -> Column:
        part = lambda i: F.get(parts, F.lit(i))
        slash, year_first = value.contains("/"), F.length(part(0)) == 4
        odd = ~year_first & F.when(slash, part(0).cast("int") > 12).otherwise(part(1).cast("int") > 12)
        month_first = ~year_first & (slash != odd)
        year = F.when(year_first, part(0)).otherwise(part(2))
        month = F.when(month_first, part(0)).otherwise(part(1))
        day = F.when(year_first, part(2)).when(month_first, part(1)).otherwise(part(0))
        # 1900-1999 has 92 x 397 days and 2000-2099 has 75 x 487.
        old = year < "2000"
        first = F.when(old, F.lit("1900-01-01")).otherwise(F.lit("2000-01-01")).cast("date")
        lefts, rights = F.when(old, 92).otherwise(75), F.when(old, 397).otherwise(487)
        known = F.date_diff(F.try_to_date(F.concat_ws("-", year, _padded(month, 2), _padded(day, 2)), "yyyy-MM-dd"), first)

        def turn(at: Column, i: Column) -> Column:
            pair = _permuted(F.floor(at / rights), at % rights, lefts, rights, key)
            return F.when((i > 0) & (F.dayofmonth(F.date_add(first, at)) > 12), at) \
                .otherwise(let(pair, lambda p: (p["l"] * rights + p["r"]).cast("int")))

        def written(new: Column) -> Column:
            short = (F.length(month) == 1) | (F.length(day) == 1)
            text = lambda form: F.date_format(new, form)
            y, m, d = text("yyyy"), F.when(short, text("M")).otherwise(text("MM")), F.when(short, text("d")).otherwise(text("dd"))
            mark = F.substring(F.regexp_replace(value, r"\d", ""), 1, 1)
            return F.when(year_first, F.concat(y, mark, m, mark, d)).when(month_first, F.concat(m, mark, d, mark, y)) \
                .otherwise(F.concat(d, mark, m, mark, y))

        # Permuting again until the day is over 12 keeps such days apart; 64 turns always suffice in practice.
        turns = F.sequence(F.lit(0), F.when(odd, 63).otherwise(0))
        return F.when(known.isNull(), value).otherwise(let(F.date_add(first, F.aggregate(turns, known, turn)), written))
    return let(F.split(value, "[-/.]"), renamed)


def _hashed(value: Column, key: str) -> Column:
    """Letters and digits from a keyed hash, as many as ``value`` has characters."""
    digest = F.sha2(F.concat(F.lit(key + "|"), value), 256)
    letters = F.translate(digest, "0123456789", "ghijkmnpqr")
    return F.substring(F.repeat(letters, F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value))


def _mail(value: Column, key: str) -> Column:
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return F.concat(_hashed(F.lower(value), key).substr(F.lit(1), F.greatest(F.length(name), F.lit(8))), F.lit("@"),
                    _hashed(F.lower(host), key).substr(F.lit(1), F.lit(8)), F.lit(".example"))


def _secret(value: Column, key: str) -> Column:
    label = F.regexp_extract(value, r"^(?:AKIA|[A-Za-z_-]+\s*[=:]\s*[\"']?)", 0)
    return F.concat(label, _hashed(F.substring(value, F.length(label) + 1, F.length(value)), key))


def _replaced(value: Column, key: str) -> Column:
    """What stands in for one match of ``PERSONAL``, and how many values were replaced in it; a struct (text, n)."""
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")
    one = F.when(value.contains("@"), _mail(value, key)).when(whole(SECRET), _secret(value, key)) \
        .when(whole(ADDRESS), _address(value, key)).when(whole(DATE), _date(value, key)) \
        .when(whole(NATIONAL_ID), _national_id(value, key)).when(whole(PHONE), _phone(value, key))
    return let(one, lambda new: F.when(new.isNull(), _cards(value, key)).otherwise(F.struct(new.alias("text"), F.lit(1).alias("n"))))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data; a value that fails its format's checks is returned as it is."""
    return _replaced(value, key)["text"]


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by pseudonyms, and their number in ``n_pseudonyms``.

    An existing column ``n_pseudonyms`` is replaced. Null texts stay null, texts
    without personal data stay as they are, and numbers that fail their checks
    (a card number's check digit, a day that does not exist) are left alone.
    """
    found = F.when(F.col("text").rlike("[0-9@=:]|AKIA"), F.regexp_extract_all("text", F.lit(f"({PERSONAL})"), F.lit(1))) \
        .otherwise(F.array().cast("array<string>"))
    columns = [f"`{c}`" for c in docs.columns if c not in ("text", "n_pseudonyms")]
    marked = docs.select(*columns, "text", F.transform(found, lambda v: _replaced(v, key)).alias("__new"))
    joined = F.array_join(F.flatten(F.zip_with(
        F.split("text", PERSONAL, -1), F.col("__new.text"), lambda p, r: F.array(p, F.coalesce(r, F.lit(""))))), "")
    new = F.when(F.size("__new") > 0, joined).otherwise(F.col("text"))
    order = [f"`{c}`" for c in docs.columns if c != "n_pseudonyms"]
    return marked.select(*columns, new.alias("text"), F.aggregate(
        F.coalesce("__new.n", F.array().cast("array<int>")), F.lit(0), lambda a, b: a + b).alias("n_pseudonyms")).select(*order, "n_pseudonyms")


def corpus_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row of ``documents`` with personal data replaced, under the key in ``spark.pitchlake.pseudonymKey``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pseudonymised(docs, spark.conf.get(KEY_CONF, "pitchlake")).select("doc_id", "text", "n_pseudonyms")
