"""Lexicon-and-rule sentiment (VADER 3.3.2 compound score) as native Spark expressions.

A text is split on white space into tokens; each token is scored from the word
list and its three predecessors, the scores are combined with the rule for
"but", exclamation and question marks are added, and the sum is normalised to
``s / sqrt(s*s + 15)`` and rounded to four places.

Tokens are exploded to rows carrying their neighbouring words, so every
per-token rule is an ordinary column expression inside whole-stage code
generation, and only the few valence-bearing tokens of each text are gathered
back (map-side: a text's tokens never leave the task that exploded them). The
word list is a caller's table (token, valence) with each token once; tokens are
joined to it, and Spark chooses the join by its size. Emoji are not expanded into their
descriptions (the rule set's emoji dictionary is not bundled); an emoji token
scores 0 like any other unknown token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import WHITESPACE_CLASS, col_of

# Rule-set constants: booster step, all-caps step, negation factor.
B_INCR = 0.293
B_DECR = -0.293
C_INCR = 0.733
N_SCALAR = -0.74

# Negation words of the rule set.
NEGATE = [
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt",
    "ain't", "aren't", "can't", "couldn't", "daren't", "didn't", "doesn't",
    "dont", "hadnt", "hasnt", "havent", "isnt", "mightnt", "mustnt", "neither",
    "don't", "hadn't", "hasn't", "haven't", "isn't", "mightn't", "mustn't",
    "neednt", "needn't", "never", "none", "nope", "nor", "not", "nothing", "nowhere",
    "oughtnt", "shant", "shouldnt", "uhuh", "wasnt", "werent",
    "oughtn't", "shan't", "shouldn't", "uh-uh", "wasn't", "weren't",
    "without", "wont", "wouldnt", "won't", "wouldn't", "rarely", "seldom", "despite",
]

# Booster (+0.293) and dampener (-0.293) words of the rule set.
BOOSTER_DICT = {
    "absolutely": B_INCR, "amazingly": B_INCR, "awfully": B_INCR,
    "completely": B_INCR, "considerable": B_INCR, "considerably": B_INCR,
    "decidedly": B_INCR, "deeply": B_INCR, "effing": B_INCR, "enormous": B_INCR, "enormously": B_INCR,
    "entirely": B_INCR, "especially": B_INCR, "exceptional": B_INCR, "exceptionally": B_INCR,
    "extreme": B_INCR, "extremely": B_INCR,
    "fabulously": B_INCR, "flipping": B_INCR, "flippin": B_INCR, "frackin": B_INCR, "fracking": B_INCR,
    "fricking": B_INCR, "frickin": B_INCR, "frigging": B_INCR, "friggin": B_INCR, "fully": B_INCR,
    "fuckin": B_INCR, "fucking": B_INCR, "fuggin": B_INCR, "fugging": B_INCR,
    "greatly": B_INCR, "hella": B_INCR, "highly": B_INCR, "hugely": B_INCR,
    "incredible": B_INCR, "incredibly": B_INCR, "intensely": B_INCR,
    "major": B_INCR, "majorly": B_INCR, "more": B_INCR, "most": B_INCR, "particularly": B_INCR,
    "purely": B_INCR, "quite": B_INCR, "really": B_INCR, "remarkably": B_INCR,
    "so": B_INCR, "substantially": B_INCR,
    "thoroughly": B_INCR, "total": B_INCR, "totally": B_INCR, "tremendous": B_INCR, "tremendously": B_INCR,
    "uber": B_INCR, "unbelievably": B_INCR, "unusually": B_INCR, "utter": B_INCR, "utterly": B_INCR,
    "very": B_INCR,
    "almost": B_DECR, "barely": B_DECR, "hardly": B_DECR, "just enough": B_DECR,
    "kind of": B_DECR, "kinda": B_DECR, "kindof": B_DECR, "kind-of": B_DECR,
    "less": B_DECR, "little": B_DECR, "marginal": B_DECR, "marginally": B_DECR,
    "occasional": B_DECR, "occasionally": B_DECR, "partly": B_DECR,
    "scarce": B_DECR, "scarcely": B_DECR, "slight": B_DECR, "slightly": B_DECR, "somewhat": B_DECR,
    "sort of": B_DECR, "sorta": B_DECR, "sortof": B_DECR, "sort-of": B_DECR,
}

# Multi-word special cases of the rule set and the valence they set.
SPECIAL_CASES = {
    "the shit": 3, "the bomb": 3, "bad ass": 1.5, "badass": 1.5, "bus stop": 0.0,
    "yeah right": -2, "kiss of death": -1.5, "to die for": 3,
    "beating heart": 3.1, "broken heart": -2.9,
}

# ASCII punctuation (Python's string.punctuation) as a regex class.
_PUNCT = "[!-/:-@\\[-`{-~]"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _map_sql(mapping: dict) -> str:
    """A string-to-double map literal as SQL text."""
    if not mapping:
        return "CAST(map() AS MAP<STRING, DOUBLE>)"
    return "map(" + ", ".join(f"{_sql_string(k)}, CAST({float(v)!r} AS DOUBLE)" for k, v in mapping.items()) + ")"


class WordMap:
    """A string-to-double lookup as SQL: a map literal plus its key set.

    Spark looks keys up in a map literal by scanning it, while ``IN`` over many
    literals becomes a hash set; every lookup is therefore guarded by the key set.
    """

    def __init__(self, mapping: dict):
        self.map_sql = _map_sql(mapping)
        self.keys_sql = "(" + ", ".join(_sql_string(k) for k in mapping) + ")" if mapping else None

    def get(self, word: str) -> str:
        if self.keys_sql is None:
            return "CAST(NULL AS DOUBLE)"
        return f"CASE WHEN {word} IN {self.keys_sql} THEN try_element_at({self.map_sql}, {word}) END"


BOOST = WordMap(BOOSTER_DICT)
SPECIAL = WordMap(SPECIAL_CASES)
NEGATE_SQL = "(" + ", ".join(_sql_string(w) for w in NEGATE) + ")"
PUNCT_SQL = _sql_string(f"^{_PUNCT}+|{_PUNCT}+$")
SPLIT_SQL = _sql_string(WHITESPACE_CLASS + "+")


def with_listed_valence(df: DataFrame, lexicon: DataFrame, word: str, out: str) -> DataFrame:
    """Add ``out``: the listed valence of the expression ``word``, null when it is not in the word list."""
    listed = lexicon.select(F.col("token").alias("_listed"), F.col("valence").alias(out))
    return df.join(listed, F.expr(word) == F.col("_listed"), "left").drop("_listed")


def _shift_right(arr: str, k: int, pad: str) -> str:
    """Element i of the result is arr[i - k] (pad before the start)."""
    pads = ", ".join([pad] * k)
    return f"slice(concat(array({pads}), {arr}), 1, size({arr}))"


def _shift_left(arr: str, k: int, pad: str) -> str:
    """Element i of the result is arr[i + k] (pad after the end)."""
    pads = ", ".join([pad] * k)
    return f"slice(concat(slice({arr}, {k + 1}, greatest(size({arr}), 1)), array({pads})), 1, size({arr}))"


def score_texts(texts: DataFrame, keys: list[str], text: str | Column, lexicon: DataFrame,
                out: str = "score") -> DataFrame:
    """Compound score of one text per key: (keys..., out).

    ``keys`` must identify a row; ``lexicon`` has (token, valence), each token
    once. Null, empty or blank text scores 0.0. Texts are hash partitioned by ``keys``; the
    per-text gathering after the token rules reuses that partitioning, so the
    scoring itself adds one exchange of the texts and nothing else.
    """
    spread = texts.repartition(*keys)
    per_text = spread.select(*keys, F.coalesce(col_of(text), F.lit("")).alias("_t")).selectExpr(
        *[f"`{k}`" for k in keys],
        f"transform(array_remove(split(_t, {SPLIT_SQL}), ''), x -> CASE WHEN length(regexp_replace(x, {PUNCT_SQL}, '')) <= 2 "
        f"THEN x ELSE regexp_replace(x, {PUNCT_SQL}, '') END) AS _w",
        "least(length(_t) - length(replace(_t, '!', '')), 4) * 0.292D + CASE "
        "WHEN length(_t) - length(replace(_t, '?', '')) > 3 THEN 0.96D "
        "WHEN length(_t) - length(replace(_t, '?', '')) > 1 THEN (length(_t) - length(replace(_t, '?', ''))) * 0.18D "
        "ELSE 0.0D END AS _amp",
    ).selectExpr(
        *[f"`{k}`" for k in keys], "_w", "_amp",
        "transform(_w, x -> lower(x)) AS _lw",
        "transform(_w, x -> x = upper(x) AND x != lower(x)) AS _up",
    )
    # Per-text scalars and the zipped token context are computed before the explode,
    # so exploded rows carry only scalars, never the whole token arrays.
    shifted = per_text.selectExpr(
        *[f"`{k}`" for k in keys], "_amp",
        "size(_w) AS _n",
        "size(filter(_up, u -> u)) > 0 AND size(filter(_up, u -> u)) < size(_w) AS _cap",
        "array_position(_lw, 'but') - 1 AS _bi",
        "_w AS w", "_lw AS lw", "_up AS up",
        f"{_shift_right('_lw', 1, chr(39) * 2)} AS p1", f"{_shift_right('_lw', 2, chr(39) * 2)} AS p2",
        f"{_shift_right('_lw', 3, chr(39) * 2)} AS p3",
        f"{_shift_right('_up', 1, 'false')} AS u1", f"{_shift_right('_up', 2, 'false')} AS u2",
        f"{_shift_right('_up', 3, 'false')} AS u3",
        f"{_shift_left('_lw', 1, chr(39) * 2)} AS n1", f"{_shift_left('_lw', 2, chr(39) * 2)} AS n2",
    )
    zipped = shifted.selectExpr(*[f"`{k}`" for k in keys], "_amp", "_n", "_cap", "_bi",
                                "arrays_zip(w, lw, up, p1, p2, p3, u1, u2, u3, n1, n2) AS _z")
    tokens = zipped.selectExpr(*[f"`{k}`" for k in keys], "_amp", "_n", "_cap", "_bi",
                               "posexplode_outer(_z) AS (_i, _tok)")
    valued = _with_valence(tokens, keys, lexicon)
    gathered = valued.groupBy(*keys, "_amp", "_n", "_bi").agg(
        F.expr("collect_list(CASE WHEN _v IS NOT NULL THEN named_struct('i', _i, 'v', _v) END)").alias("_hits"))
    scored = _combine(gathered, keys)
    return scored.withColumnRenamed("_score", out)


def _with_valence(tokens: DataFrame, keys: list[str], lexicon: DataFrame) -> DataFrame:
    """Add ``_v``: each token's valence after the negation, all-caps, booster, idiom and "least" rules.

    Null for tokens that carry none (not in the word list, or a modifier word).
    Every lookup of a neighbouring word is made once, as its own column; each
    rule is then its own projection over those columns.
    """
    ks = [f"`{k}`" for k in keys]
    carry = ks + ["_amp", "_n", "_cap", "_bi", "_i", "_tok"]
    me, p1, p2, p3, n1, n2 = "_tok.lw", "_tok.p1", "_tok.p2", "_tok.p3", "_tok.n1", "_tok.n2"

    def negated(w):
        return f"(coalesce({w} IN {NEGATE_SQL}, false) OR instr({w}, 'n\\'t') > 0)"

    def boost(w):
        return BOOST.get(w)

    def special(w):
        return SPECIAL.get(w)

    # Only word-list tokens can carry valence; other tokens are dropped before the
    # neighbour rules, except each text's first token, which keeps every text present.
    df = with_listed_valence(tokens, lexicon, me, "_lexv").where("_lexv IS NOT NULL OR coalesce(_i = 0, true)")
    for word, out in ((p1, "_l1"), (p2, "_l2"), (p3, "_l3"), (n1, "_ln")):
        df = with_listed_valence(df, lexicon, word, out)
    seqs = [f"concat_ws(' ', {p1}, {me})", f"concat_ws(' ', {p2}, {p1}, {me})", f"concat_ws(' ', {p2}, {p1})",
            f"concat_ws(' ', {p3}, {p2}, {p1})", f"concat_ws(' ', {p3}, {p2})"]
    look = carry + ["_lexv", "_lx1", "_lx2", "_lx3", "_b1", "_b2", "_b3", "_neg1", "_neg2", "_neg3",
                    "_sc", "_sc01", "_sc012", "_bg"]
    df = df.selectExpr(
        *carry, "_lexv",
        "_l1 IS NOT NULL AS _lx1", "_l2 IS NOT NULL AS _lx2", "_l3 IS NOT NULL AS _lx3",
        f"{boost(p1)} AS _b1", f"{boost(p2)} AS _b2", f"{boost(p3)} AS _b3",
        f"{negated(p1)} AS _neg1", f"{negated(p2)} AS _neg2", f"{negated(p3)} AS _neg3",
        "coalesce(" + ", ".join(special(q) for q in seqs) + ") AS _sc",
        f"{special(f'concat_ws(chr(32), {me}, {n1})')} AS _sc01",
        f"{special(f'concat_ws(chr(32), {me}, {n1}, {n2})')} AS _sc012",
        " + ".join(f"coalesce({boost(q)}, 0.0D)" for q in (seqs[3], seqs[4], seqs[2])) + " AS _bg",
        f"_lexv IS NOT NULL AND {boost(me)} IS NULL AND NOT ({me} = 'kind' AND {n1} = 'of') AS _cand",
        f"CASE WHEN {me} = 'no' AND _i != _n - 1 AND _ln IS NOT NULL THEN 0.0D ELSE _lexv END AS _base",
    )

    def step(frame, *exprs):
        return frame.selectExpr(*look, *exprs)

    def scalar(b, upper):
        return (f"CASE WHEN {b} IS NOT NULL THEN (CASE WHEN _v < 0 THEN -{b} ELSE {b} END) + "
                f"(CASE WHEN {upper} AND _cap THEN (CASE WHEN _v > 0 THEN 0.733D ELSE -0.733D END) ELSE 0.0D END) "
                f"ELSE 0.0D END")

    no_before = (f"(_i > 0 AND {p1} = 'no') OR (_i > 1 AND {p2} = 'no') OR "
                 f"(_i > 2 AND {p3} = 'no' AND {p1} IN ('or', 'nor'))")
    first = f"(CASE WHEN _cand THEN (CASE WHEN {no_before} THEN _lexv * {N_SCALAR}D ELSE _base END) END)"
    # base valence with all-caps emphasis
    df = df.selectExpr(*look, f"CASE WHEN {first} IS NOT NULL AND _tok.up AND _cap THEN (CASE WHEN {first} > 0 "
                              f"THEN {first} + 0.733D ELSE {first} - 0.733D END) ELSE {first} END AS _v")
    # one preceding word: booster, then negation
    s1 = f"(_v + {scalar('_b1', '_tok.u1')})"
    df = step(df, f"CASE WHEN _v IS NOT NULL AND _i > 0 AND NOT _lx1 THEN "
                  f"(CASE WHEN _neg1 THEN {s1} * {N_SCALAR}D ELSE {s1} END) ELSE _v END AS _v")
    # two words back
    s2 = f"(_v + ({scalar('_b2', '_tok.u2')}) * 0.95D)"
    df = step(df, f"CASE WHEN _v IS NOT NULL AND _i > 1 AND NOT _lx2 THEN (CASE "
                  f"WHEN {p2} = 'never' AND {p1} IN ('so', 'this') THEN {s2} * 1.25D "
                  f"WHEN {p2} = 'without' AND {p1} = 'doubt' THEN {s2} "
                  f"WHEN _neg2 THEN {s2} * {N_SCALAR}D ELSE {s2} END) ELSE _v END AS _v")
    # three words back, then multi-word idioms
    df = step(df, "_v", f"_v + ({scalar('_b3', '_tok.u3')}) * 0.9D AS _s")
    negated3 = (f"(CASE WHEN ({p3} = 'never' AND {p2} IN ('so', 'this')) OR {p1} IN ('so', 'this') "
                f"THEN _s * 1.25D WHEN {p3} = 'without' AND ({p2} = 'doubt' OR {p1} = 'doubt') THEN _s "
                f"WHEN _neg3 THEN _s * {N_SCALAR}D ELSE _s END)")
    idioms = (f"(CASE WHEN _n - 1 > _i + 1 AND _sc012 IS NOT NULL THEN _sc012 "
              f"WHEN _n - 1 > _i AND _sc01 IS NOT NULL THEN _sc01 ELSE coalesce(_sc, {negated3}) END)")
    df = step(df, f"CASE WHEN _v IS NOT NULL AND _i > 2 AND NOT _lx3 THEN {idioms} + _bg ELSE _v END AS _v")
    # "least" before the word
    prev_least = f"NOT _lx1 AND {p1} = 'least'"
    return df.selectExpr(*carry, f"CASE WHEN _i > 1 AND {prev_least} THEN "
                                 f"(CASE WHEN {p2} != 'at' AND {p2} != 'very' THEN _v * {N_SCALAR}D ELSE _v END) "
                                 f"WHEN _i > 0 AND {prev_least} THEN _v * {N_SCALAR}D ELSE _v END AS _v")


def _combine(gathered: DataFrame, keys: list[str]) -> DataFrame:
    """Rule for the first "but", punctuation emphasis and normalisation, over each text's valences.

    Valences before the first "but" count half and those after it one and a half
    times, by the rule set's own procedure: for each token from the "but" on, it
    scales the first list entry equal to that token's valence. The total differs
    from the plain rule only when a later valence equals an already halved earlier
    one, so that case is replayed over the (usually empty) set of such values.
    """
    ks = [f"`{k}`" for k in keys]
    parts = gathered.selectExpr(*ks, "_amp", "_n", "_bi", "array_sort(_hits) AS _hs").selectExpr(
        *ks, "_amp", "_n", "_bi",
        "aggregate(_hs, 0.0D, (a, x) -> a + x.v) AS _plain",
        "transform(filter(_hs, x -> x.i < _bi AND x.v != 0), x -> x.v * 0.5D) AS _before",
        "transform(filter(_hs, x -> x.i >= _bi AND x.v != 0), x -> x.v) AS _after",
        "aggregate(filter(_hs, x -> x.i = _bi), 0.0D, (a, x) -> x.v) AS _vbut",
    ).selectExpr(*ks, "_amp", "_n", "_bi", "_plain", "_before", "_after", "_vbut",
                 "array_distinct(_after) AS _aset")
    # Halved earlier values that recur later; found with hash-based set operations,
    # so the usual case (no such value) costs one pass over each side.
    parts = parts.selectExpr(*ks, "_amp", "_n", "_bi", "_plain", "_before", "_after", "_vbut", "_aset",
                             "CASE WHEN _bi >= 0 AND arrays_overlap(_before, _aset) "
                             "THEN array_intersect(_before, _aset) ELSE array() END AS _common")
    parts = parts.selectExpr(*ks, "_amp", "_n", "_bi", "_plain", "_before", "_after", "_vbut", "_aset",
                             "CASE WHEN size(_common) > 0 THEN filter(_before, x -> array_contains(_common, x)) "
                             "ELSE array() END AS _h0")
    delta = "CASE WHEN s = _vbut THEN 0.0D ELSE s * 0.5D END"
    replay = (
        "aggregate(_after, named_struct('h', _h0, 'd', 0.0D), (acc, s) -> CASE WHEN array_position(acc.h, s) > 0 "
        "THEN named_struct('h', CASE WHEN array_contains(_aset, s * 0.5D) "
        "THEN concat(filter(acc.h, (x, j) -> j != array_position(acc.h, s) - 1), array(s * 0.5D)) "
        "ELSE filter(acc.h, (x, j) -> j != array_position(acc.h, s) - 1) END, 'd', acc.d - s * 0.5D) "
        f"ELSE named_struct('h', acc.h, 'd', acc.d + {delta}) END).d"
    )
    simple = f"aggregate(_after, 0.0D, (a, s) -> a + {delta})"
    totals = parts.selectExpr(
        *ks, "_amp", "_n",
        "CASE WHEN _bi < 0 THEN _plain ELSE aggregate(_before, 0.0D, (a, x) -> a + x) + "
        f"aggregate(_after, 0.0D, (a, x) -> a + x) + CASE WHEN size(_h0) > 0 THEN {replay} ELSE {simple} END END AS _total",
    ).selectExpr(*ks, "_n", "CASE WHEN _total > 0 THEN _total + _amp WHEN _total < 0 THEN _total - _amp "
                            "ELSE _total END AS _total")
    return totals.selectExpr(*ks, "CASE WHEN _n = 0 THEN 0.0D ELSE round(greatest(least("
                                  "_total / sqrt(_total * _total + 15), 1.0D), -1.0D), 4) END AS _score")
