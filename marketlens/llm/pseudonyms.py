"""Pseudonyms for personal numbers and dates that keep the format of what they replace.

Values are found by pattern, checked (card numbers by their check digit, dates by the calendar, addresses
by their ranges) and moved to another valid value of the same format by a Feistel network: a keyed
permutation, so equal values get equal pseudonyms in every document and different ones stay different.
Everything is Spark expressions; no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import read_table

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# What may be a personal value, in order of preference where two could start at the same character.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,9}+",
    "address": rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\w|\.\d)",
    "date": r"(?<![\w./-])(?:\d{4}(?:-[01]\d-|/[01]\d/)[0-3]\d|[0-3]\d(?:\.[01]\d\.|/[0-3]\d/)\d{4})(?!\d|[./-]\d)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "key": r"(?<!\w)(?=[a-fA-F]*\d)[0-9a-fA-F]{32,64}(?!\w)",
}
# Phone numbers, of seven to fifteen digits after a plus, and neighbouring numbers, of which some may be cards.
# Both end where another kind of value starts.
PATTERNS["phone"] = (r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]?\d{4}(?!\w)"
                     rf"|(?<!\w)\+\d(?:\)?(?:[ .-](?!{'|'.join(PATTERNS.values())}))?\(?\d){{6,14}}(?!\w)")
PATTERNS["cards"] = (r"(?<![\w.+-])(?=\d(?:[ -]?\d){12})\d{1,19}+(?!\w)"
                     rf"(?:[ -](?!{'|'.join(PATTERNS.values())})\d{{1,19}}+(?!\w))*+")
# How cards are written: in one piece or in groups that don't start with a year; the longer form last.
CARDS = [r"^(?:\d{13,19}|(?!1[5-9]|2[01])\d{4}(?:([ -])\d{4}\1\d{4}\1\d{4}|([ -])\d{6}\2\d{4,5}))(?!\d)",
         r"^(?!1[5-9]|2[01])\d{4}([ -])\d{4}\1\d{4}\1\d{4}\1\d{3}(?!\d)"]
ANY = "|".join(PATTERNS.values())
ROUNDS = 8
FIRST_DAY, BLOCK_DAYS, BLOCKS = "1900-01-01", 30 * 487, 5  # dates stay within their block of forty years


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _secret(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that depend on the key and all parts."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def _number(digits: Column, start: Column | int, length: int) -> Column:
    return F.conv(F.substr(digits, F.lit(start) if isinstance(start, int) else start, F.lit(length)), 16, 10).cast("long")


def _characters(text: Column) -> Column:
    return F.split(text, "")


def _feistel(left: Column, right: Column, change_left: Callable, change_right: Callable) -> Column:
    """Alternately change one half by what the other half says; each step can be undone, so it is a permutation."""
    def step(state: Column, turn: Column) -> Column:
        changed_left = F.struct(change_left(state["left"], state["right"], turn).alias("left"), state["right"].alias("right"))
        changed_right = F.struct(state["left"].alias("left"), change_right(state["right"], state["left"], turn).alias("right"))
        return F.when(turn % 2 == 1, changed_left).otherwise(changed_right)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("left"), right.alias("right")), step)


def permuted_pair(left: Column, right: Column, sizes: tuple[int, int], key: str) -> Column:
    """A keyed permutation of all pairs of numbers below ``sizes``, as a struct of ``left`` and ``right``."""
    def change(size: int) -> Callable:
        return lambda half, other, turn: F.pmod(half + _number(_secret(key, turn, other), 1, 12), F.lit(size).cast("long"))

    return _feistel(left.cast("long"), right.cast("long"), change(sizes[0]), change(sizes[1]))


def permuted_text(text: Column, key: str, alphabet: int = 26) -> Column:
    """A keyed permutation of texts of ASCII letters and digits with the same kinds of characters in each place.

    ``alphabet`` says how many letters there are, counted from A; 6 keeps hexadecimal numbers hexadecimal.
    """
    def moved(character: Column, place: Column, digits: Column) -> Column:
        code = F.ascii(character)
        first = F.when(code < 58, 48).when(code < 91, 65).otherwise(97)
        size = F.when(code < 58, 10).otherwise(alphabet)
        step = _number(digits, place % 31 * 2 + 1, 2).cast("int")
        return F.when(character == "", "").otherwise(F.char(first + (code - first + step) % size))

    def change(half: Column, other: Column, turn: Column) -> Column:
        return _let(_secret(key, turn, other),
                    lambda digits: F.array_join(F.transform(_characters(half), lambda c, k: moved(c, k, digits)), ""))

    half = F.floor(F.length(text) / 2).cast("int")
    halves = _feistel(F.substr(text, F.lit(1), half), F.substr(text, half + 1), change, change)
    return _let(halves, lambda both: F.concat(both["left"], both["right"]))


def _repeated(value: Column, move: Callable[[Column], Column], valid: Callable[[Column], Column], most: int = 99) -> Column:
    """``move`` applied until the value is ``valid``: a permutation of the valid values if ``move`` is one of all."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(most)), move(value), lambda v, _: F.when(valid(v), v).otherwise(move(v)))


def _bare(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _dressed(value: Column, bare: Column) -> Column:
    """The characters of ``bare`` in the places where ``value`` has letters and digits."""
    def place(character: Column, k: Column) -> Column:
        before = F.length(_bare(F.substr(value, F.lit(1), k + 1)))
        return F.when(character.rlike("[0-9A-Za-z]"), F.substr(bare, before, F.lit(1))).otherwise(character)

    return _let(bare, lambda _: F.array_join(F.transform(_characters(value), place), ""))


def check_digit(digits: Column) -> Column:
    """The digit that makes a card number of ``digits`` and itself valid (every second digit doubled)."""
    def worth(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * 2
        return F.when(place % 2 == 0, doubled - F.when(doubled > 9, 9).otherwise(0)).otherwise(digit.cast("int"))

    total = F.aggregate(F.transform(_characters(F.reverse(digits)), worth), F.lit(0), lambda a, b: a + b)
    return F.pmod(-total, F.lit(10)).cast("string")


def _valid_card(value: Column) -> Column:
    return _let(_bare(value), lambda d: F.length(d).between(13, 19) & (
        check_digit(F.substr(d, F.lit(1), F.length(d) - 1)) == F.substr(d, F.length(d))))


def _card(value: Column, key: str) -> Column:
    body = _let(_bare(value), lambda d: F.substr(d, F.lit(1), F.length(d) - 1))
    fresh = _let(_let(body, lambda b: permuted_text(b, key)), lambda b: F.concat(b, check_digit(b)))
    return _let(fresh, lambda f: _dressed(value, f))


def _cards(value: Column, key: str) -> Column:
    """Neighbouring numbers with every card among them replaced, and how many, as a struct of ``new`` and ``changed``.

    Where none is written in a usual form, all numbers together may be one card in groups of other sizes.
    """
    def card_at(groups: Column, k: Column) -> Column:
        ahead = F.array_join(F.slice(groups, k + 1, F.lit(5)), "")
        written = _let(ahead, lambda text: F.array(*[F.regexp_extract(text, form, 0) for form in CARDS]))
        valid = F.filter(written, lambda c: F.when(c != "", _valid_card(c)).otherwise(False))
        return F.transform(valid, lambda c: F.struct(
            c.alias("card"), k.alias("start"), (k + F.size(F.split(c, "[ -]"))).alias("end")))

    def apart(taken: Column, cards: Column) -> Column:
        """Of cards that overlap, the first."""
        free = (F.size(cards) > 0) & (F.coalesce(F.try_element_at(taken, F.lit(-1))["end"], F.lit(0)) <= cards[0]["start"])
        return F.when(free, F.concat(taken, F.slice(cards, 1, 1))).otherwise(taken)

    def replaced(groups: Column, taken: Column) -> Column:
        def up_to(card: Column, k: Column) -> Column:
            start = F.when(k > 0, F.get(taken, k - 1)["end"]).otherwise(0)
            behind = F.regexp_extract(F.get(groups, card["end"] - 1), "[ -]?$", 0)
            return F.concat(F.array_join(F.slice(groups, start + 1, card["start"] - start), ""), _card(card["card"], key), behind)

        rest = F.slice(groups, F.element_at(taken, -1)["end"] + 1, F.size(groups))
        return F.concat(F.array_join(F.transform(taken, up_to), ""), F.array_join(rest, ""))

    def changed(groups: Column) -> Column:
        cards = F.transform(groups, lambda _, k: card_at(groups, k))
        none = F.array().cast("array<struct<card: string, start: int, end: int>>")
        return _let(F.aggregate(cards, none, apart), lambda taken: (
            F.when(F.size(taken) > 0, _change(replaced(groups, taken), F.size(taken)))
            .when(_valid_card(value), _change(_card(value, key), F.lit(1))).otherwise(_change(value, F.lit(0)))))

    return _let(F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0)), changed)


def _change(new: Column, changed: Column) -> Column:
    return F.struct(new.alias("new"), changed.cast("int").alias("changed"))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    moved = _let(parts, lambda p: permuted_pair(p[0] * 256 + p[1], p[2] * 256 + p[3], (1 << 16, 1 << 16), key))
    return _let(moved, lambda m: F.concat_ws(".", *[
        F.floor(m[half] / 256) if high else m[half] % 256 for half in ("left", "right") for high in (True, False)]))


def _date(value: Column, key: str) -> Column:
    """Dates from 1900 to 2099; others, and days that the calendar lacks, stay.

    With slashes the day comes first, or the month where only that is a date. Dates of the second kind stay
    of that kind: their day is after the twelfth, and the permutation is repeated until it is again.
    """
    first = F.lit(FIRST_DAY).cast("date")

    def moved(number: Column) -> Column:
        within = F.pmod(number, F.lit(BLOCK_DAYS))
        pair = permuted_pair(F.floor(within / 487), within % 487, (BLOCK_DAYS // 487, 487), key)
        return _let(pair, lambda m: (number - within + m["left"] * 487 + m["right"]).cast("int"))

    def late(number: Column) -> Column:
        return _repeated(number, moved, lambda n: F.dayofmonth(F.date_add(first, n)) > 12)

    def replaced(layout: str, move: Callable = moved, otherwise: Column = value) -> Column:
        def fresh(number: Column) -> Column:
            known = (number >= 0) & (number < BLOCKS * BLOCK_DAYS)
            return F.when(number.isNull(), otherwise).when(known, F.date_format(F.date_add(first, move(number)), layout)) \
                .otherwise(value)

        return _let(F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), first), fresh)

    return (F.when(value.rlike(r"^\d{4}-"), replaced("yyyy-MM-dd")).when(value.rlike(r"^\d{4}/"), replaced("yyyy/MM/dd"))
            .when(value.contains("."), replaced("dd.MM.yyyy"))
            .otherwise(replaced("dd/MM/yyyy", otherwise=replaced("MM/dd/yyyy", late))))


def _email(value: Column, key: str) -> Column:
    """Everything before the last dot is permuted; the top-level domain stays."""
    name = F.regexp_replace(value, r"\.[^.]*$", "")
    fresh = _let(permuted_text(_bare(name), key), lambda f: _dressed(name, f))
    return F.concat(fresh, F.regexp_extract(value, r"\.[^.]*$", 0))


def _social(value: Column, key: str) -> Column:
    """Social security numbers; those of an area that is never given out stay."""
    def valid(number: Column) -> Column:
        return ~number.rlike("^(000|666|9)")

    fresh = _let(_bare(value), lambda bare: _repeated(bare, lambda b: permuted_text(b, key), valid))
    return F.when(valid(value), _let(fresh, lambda f: _dressed(value, f))).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """What replaces a found value (``new``) and how many values changed in it; what fails its check stays."""
    digits = _let(permuted_text(_bare(value), key), lambda f: _dressed(value, f))
    one = (F.when(value.contains("@"), _email(value, key))
           .when(value.rlike(rf"^(?:{OCTET}\.){{3}}{OCTET}$"), _address(value, key))
           .when(value.rlike(r"^(\d{4}[-/]\d\d[-/]\d\d|\d\d[./]\d\d[./]\d{4})$"), _date(value, key))
           .when(value.rlike(r"^[0-9a-fA-F]{32,}$"), permuted_text(value, key, alphabet=6))
           .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), _social(value, key))
           .otherwise(digits))
    cards = value.rlike(r"^\d[\d -]*$") & ~value.rlike(r"^(\d{4}-\d\d-\d\d|\d{3}-\d\d-\d{4}|\d{3}-\d{3}[ -]?\d{4}|\d{32,})$")
    return F.when(cards, _cards(value, key)).otherwise(_let(one, lambda new: _change(new, new != value)))


def pseudonymized(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced, and ``replaced``, how many changed, as a struct.

    Null texts stay null with a count of 0; texts without personal values stay as they are.
    """
    changes = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key))
    joined = _let(changes, lambda c: F.struct(
        F.array_join(F.zip_with(F.split(text, ANY, -1), c["new"], lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
        .alias("text"),
        F.aggregate(c["changed"], F.lit(0), lambda a, b: a + b).alias("replaced")))
    return F.when(text.rlike("[0-9@]"), joined).otherwise(F.struct(text.alias("text"), F.lit(0).alias("replaced")))


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms in ``text``; a column ``n_chars`` follows the text's new length."""
    fresh = documents.withColumn("text", pseudonymized(F.col("text"), key)["text"])
    return fresh.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) \
        if "n_chars" in documents.columns else fresh


def document_pseudonyms(spark: SparkSession, root: str, key: str = "corpus") -> DataFrame:
    """Every document with its pseudonymized text and the number of values replaced.

    Whoever knows ``key`` can link pseudonyms to guessed values: give a secret one outside of trials.
    """
    documents = read_table(spark, root, "documents").select("doc_id", pseudonymized(F.col("text"), key).alias("p"))
    return documents.select("doc_id", "p.text", "p.replaced")
