import re
from datetime import datetime

from pyspark.sql import functions as F

from marketlens.llm import pseudonyms as p
from tests.llm.tables import write

# Made-up personal data of every kind, and values that fail their checks.
PRIVATE = ["jo.doe7@mail.example.com", "10.20.30.40", "+1 (974) 555-3436", "4111 1111 1111 1111", "4111111111111111",
           "1985-02-28", "28.02.1985", "078-05-1120", "0f3a" * 9]
HARMLESS = ["4111111111111112", "300.1.1.1", "1.2.3.4.5", "1985-02-30", "1066-10-14", "666-12-1234", "3.14", "42", "a@b"]


def valid_card(digits):
    total = sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits)))
    return total % 10 == 0


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[0-9]", "0", text))


def test_formats_links_and_checks(spark, tmp_path):
    rows = [(i, f"Start {v}, then {v}!! end") for i, v in enumerate(PRIVATE + HARMLESS)]
    rows += [(100, None), (101, ""), (102, "no values"), (103, "x " * 300_000 + PRIVATE[0])]
    found = {r.doc_id: r for r in p.document_pseudonyms(spark, write(spark, tmp_path, documents=rows)).collect()}
    for i, value in enumerate(PRIVATE):
        first, second = re.fullmatch(r"Start (.*), then (.*)!! end", found[i].text).groups()
        assert first == second != value and found[i].replaced == 2
        if i != 1:
            assert shape(first) == shape(value)
    card = found[3].text[6:25]
    assert valid_card(card.replace(" ", "")) and card.replace(" ", "") == found[4].text[6:22]
    for i, value in enumerate(HARMLESS, len(PRIVATE)):
        assert found[i].text == rows[i][1] and found[i].replaced == 0, value
    assert found[100].text is None and found[101].text == "" and found[102].text == "no values"
    assert found[103].text.startswith("x " * 300_000) and found[103].replaced == 1


def test_networks_are_permutations(spark):
    numbers = spark.range(10_000)
    texts = numbers.select(p.permuted_text(F.lpad(F.col("id").cast("string"), 4, "0"), "k").alias("t"))
    assert sorted(r.t for r in texts.collect()) == [f"{k:04}" for k in range(10_000)]
    pairs = spark.range(30 * 487).select(p.permuted_pair(F.floor(F.col("id") / 487), F.col("id") % 487, (30, 487), "k").alias("m"))
    assert pairs.distinct().count() == 30 * 487
    other = numbers.select(p.permuted_text(F.lpad(F.col("id").cast("string"), 4, "0"), "another").alias("t"))
    assert [r.t for r in other.take(50)] != [r.t for r in texts.take(50)]


def test_character_counts_follow_the_text(spark):
    documents = spark.createDataFrame([(1, "at 9.9.9.9", 10, "k")], "doc_id long, text string, n_chars long, p string")
    row = p.pseudonymize(documents, "k").first()
    assert row.n_chars == len(row.text) and row.p == "k"
    assert p.pseudonymize(documents.limit(0), "k").count() == 0


def test_cards_beside_other_numbers(spark):
    """Numbers next to a card neither hide it nor change. All values are made up for the test."""
    card, grouped, short = "4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"
    texts = {f"{card} {card}": 2, f"{grouped} {grouped}": 2, f"{card} 12/27": 1, f"{grouped} 12/27 123": 1,
             f"2024 {grouped} 123": 1, f"12 {short} {grouped}, {card} 2nd": 3, "41111111 11111111": 1,
             f"{card} 078-05-1120": 2, f"{card} 10.20.30.40": 2, f"{card} 1985-02-28": 2, f"555-123-4567 {card}": 2,
             "1990 1991 1992 1993 1994 1995 1996": 0, "1234567890123456789012 1": 0}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", p.pseudonymized(F.col("t"), "k").alias("p"))
    found = {r.t: r.p for r in rows.collect()}
    fresh = found[f"{card} {card}"].text.split()[0]
    assert valid_card(fresh) and found[f"{card} 12/27"].text == f"{fresh} 12/27"
    for text, count in texts.items():
        new = found[text].text
        assert found[text].replaced == count, (text, new)
        assert "10.20" in text or shape(new) == shape(text)  # parts of addresses have one to three digits
        assert card not in new and grouped not in new and short not in new
    spaced = " ".join(fresh[k:k + 4] for k in range(0, 16, 4))
    assert found[f"2024 {grouped} 123"].text == f"2024 {spaced} 123"
    assert found[f"{grouped} 12/27 123"].text == f"{spaced} 12/27 123"


def test_month_first_dates_upper_case_keys_and_foreign_phones(spark):
    """All values are made up for the test."""
    values = ["12/31/1999", "12/15/1999", "0F3A" * 9, "+33 6 12 34 56 78", "+34 612345678", "+44 (0)20 7946 0958"]
    same = ["31/31/1999", "02/30/1999", "+12 345", "+1234567890123456"]
    days = [f"{m:02}/{d:02}/{y}" for y in (1999, 2000) for m in range(1, 13) for d in range(13, 29)]
    beside = ["+33 6 12 34 56 78 12/31/1999"]
    rows = spark.createDataFrame([(t,) for t in values + same + days + beside], "t string")
    found = {r.t: r.p for r in rows.select("t", p.pseudonymized(F.col("t"), "k").alias("p")).collect()}
    for value in values:
        assert found[value].replaced == 1 and found[value].text != value
        assert re.sub("[A-F]", "A", shape(found[value].text)) == re.sub("[A-F]", "A", shape(value))
    assert [found[v].text for v in same] == same
    fresh = [datetime.strptime(found[v].text, "%m/%d/%Y") for v in days]
    assert len(set(fresh)) == len(days) and all(d.day > 12 for d in fresh)
    assert found[beside[0]].text == f"{found[values[3]].text} {found[values[0]].text}"


def test_valid_social_security_numbers_stay_valid(spark):
    areas = [a for a in range(1, 900) if a != 666]
    numbers = [f"{a:03}-{g:02}-{s:04}" for a in areas for g, s in ((a % 99 + 1, 7 * a), (5, 1120), (99, 9999))]
    rows = spark.createDataFrame([(n,) for n in numbers], "n string").select(p.pseudonym(F.col("n"), "k").alias("p")).collect()
    found = {r.p.new for r in rows}
    assert len(found) == len(set(numbers)) and all(r.p.changed for r in rows)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-\d\d-\d{4}", n) for n in found)
