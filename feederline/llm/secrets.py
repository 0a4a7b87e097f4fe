"""Secrets in texts: known forms by pattern, and random strings by a battery of randomness tests.

A candidate is a long run of encoding characters that isn't plain words. Its encoding (hex, base32,
base36 or base64) gives the alphabet for four tests of the hypothesis that its symbols are drawn at
random: a chi-squared test of uniform use, a runs test of low and high symbols, the correlation of
neighbours, and the share of common letters, of which words have many. Fisher's method combines their p-values.

Random strings have p-values spread evenly from 0 to 1; identifiers and paths crowd near 0. Every
encoding and length class starts from the same low threshold, so a lone secret is found as surely as
one of many. The threshold rises only where the p-values clearly show more than ``false_share`` of
non-random strings among the accepted ones.

Everything is built-in SQL functions over one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederline.llm.stored import stored

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_KEY = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower32": "abcdefghijklmnopqrstuvwxyz234567",
    "base36": "abcdefghijklmnopqrstuvwxyz0123456789",
    "upper36": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
COMMON_LETTERS = "etaoinsrhldu"
_STEPS_PER_DECADE = 4
_START = 3 * _STEPS_PER_DECADE


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def running_sums(numbers: Column) -> Column:
    """Sums of an array up to each place, by adding the sum 1, 2, 4, ... places before."""
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1.0)).cast("int"))
    steps = F.transform(rounds, lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(steps, numbers, lambda sums, step: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0))))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, match), in code points."""
    def placed(found: Column) -> Column:
        lengths = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: (
            F.length(gap) + F.coalesce(F.length(match), F.lit(0))))
        ends = F.slice(let(lengths, running_sums), 1, F.size(found))
        return F.zip_with(found, ends, lambda match, end: F.struct(
            (end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")))

    empty = "cast(array() as array<struct<start: int, end: int, match: string>>)"
    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(
        F.expr(empty))


def _upper_tail(z: Column) -> Column:
    """Chance that a normal variable exceeds z (a logistic approximation, off by at most 0.0002)."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 0.07056 * F.pow(z, F.lit(3)) + 1.5976 * z)))


def encoding(token: Column) -> Column:
    """The encoding whose alphabet a token uses, or null for words and other text."""
    mixed = token.rlike("[0-9]") & token.rlike("[A-Z]") & token.rlike("[a-z]")
    dashed = token.rlike("^([0-9a-f-]+|[0-9A-F-]+)$") & token.rlike("[0-9]") & token.rlike("[A-Fa-f]")
    return (F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$") & token.rlike("[0-9]") | dashed, "hex")
            .when(token.rlike("^[A-Z2-7]+=*$") & token.rlike("[2-7]"), "base32")
            .when(token.rlike("^[a-z2-7]+=*$") & token.rlike("[2-7]"), "lower32")
            .when(token.rlike("^[a-z0-9]+$") & token.rlike("[0-9]") & token.rlike("[a-z]"), "base36")
            .when(token.rlike("^[A-Z0-9]+$") & token.rlike("[0-9]") & token.rlike("[A-Z]"), "upper36").when(mixed, "base64"))


def randomness(token: Column, kind: Column) -> Column:
    """Combined p-value of the battery for a token of the given encoding."""
    symbols = F.when(kind == "hex", F.lower(F.translate(token, "-", ""))).otherwise(F.translate(F.rtrim(token, F.lit("=")), "-_=", "+/"))
    alphabet = F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair])[kind]
    ranks = F.transform(F.split(symbols, ""), lambda c: F.instr(alphabet, c) - 1.0)

    def tests(x: Column) -> Column:
        n, k = F.size(x).cast("double"), F.length(alphabet).cast("double")
        last = F.slice(x, 2, F.size(x) - 1)
        squares = F.aggregate(F.array_distinct(x), F.lit(0.0), lambda total, symbol: total + F.pow(
            F.size(F.filter(x, lambda y: y == symbol)).cast("double"), F.lit(2)))
        uniform = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

        high = F.size(F.filter(x, lambda y: y >= k / 2)).cast("double")
        turns = F.aggregate(F.zip_with(F.slice(x, 1, F.size(x) - 1), last, lambda a, b: F.when(
            (a >= k / 2) != (b >= k / 2), 1.0).otherwise(0.0)), F.lit(1.0), lambda total, one: total + one)
        product = 2 * high * (n - high)
        spread = product * (product - n) / (n * n * (n - 1))
        runs = F.when(spread > 0, (turns - product / n - 1) / F.sqrt(spread)).otherwise(F.sqrt(n))

        middle = (k - 1) / 2
        pairs = F.aggregate(F.zip_with(F.slice(x, 1, F.size(x) - 1), last, lambda a, b: (a - middle) * (b - middle)),
                            F.lit(0.0), lambda total, one: total + one)
        serial = pairs / ((k * k - 1) / 12) / F.sqrt(n - 1)

        part = F.create_map(*[F.lit(v) for name, letters in ALPHABETS.items() for v in (
            name, sum(c in COMMON_LETTERS for c in letters.lower()) / len(letters))])[kind]
        common = n - F.length(F.translate(F.lower(symbols), COMMON_LETTERS, ""))
        wordlike = (common - 0.5 - n * part) / F.sqrt(n * part * (1 - part))

        tails = (_upper_tail(uniform), 2 * _upper_tail(F.abs(runs)), 2 * _upper_tail(F.abs(serial)), _upper_tail(wordlike))
        half = -sum((F.log(F.greatest(p, F.lit(1e-300))) for p in tails), F.lit(0.0))
        # the upper tail of a chi-squared variable with eight degrees of freedom
        return let(half, lambda h: F.least(F.lit(1.0), F.exp(-h) * (1 + h + h * h / 2 + h * h * h / 6)))

    return let(ranks, tests)


def _thresholds(candidates: DataFrame, false_share: float) -> dict[str, float]:
    """Lowest accepted p-value of each family, from counts of p-values on a logarithmic grid."""
    step = F.least(F.lit(_START), F.floor(-F.log10(F.greatest("p", F.lit(1e-300))) * _STEPS_PER_DECADE))
    seen: dict[str, list[int]] = {}
    for row in candidates.groupBy("family", step.cast("int").alias("step")).count().collect():  # few steps for each family
        seen.setdefault(row["family"], [0] * (_START + 1))[row["step"]] = row["count"]
    return {family: _threshold(counts, false_share) for family, counts in seen.items()}


def _threshold(seen: list[int], false_share: float) -> float:
    """Threshold of a family with ``seen`` p-values in each step of the grid, the last for all lower ones.

    Random p-values are even above any threshold. It rises past those in excess: more than ``false_share``
    of all, and three deviations more than chance puts there.
    """
    edges = [10 ** (-step / _STEPS_PER_DECADE) for step in range(_START + 1)]
    at = step = _START
    while step > 1:
        step -= 1
        total, low = sum(seen[:at]), sum(seen[step:at])
        share = (edges[step] - edges[at]) / (1 - edges[at])
        excess = low - total * share
        if excess > max(false_share * total, 1 + 3 * (total * share * (1 - share)) ** 0.5):
            at = step
    return edges[at]


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.array(*map(F.lit, KINDS))[s["kind"]], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 false_share: float = 0.1) -> DataFrame:
    """Per row: the id, counts of the known forms, ``base_sha256`` and all ``spans`` as kind:start:end.

    Kinds are ``assign`` (a named password, token or key), ``access`` (cloud access keys), ``hex`` and
    ``random``; a random string that touches a span of a known form is left out. Offsets count code
    points, ends excluded. A null text is empty and has no spans. Other input columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    def known(kind: int, pattern: str) -> Column:
        found = matches(text, pattern)
        if kind == 0:
            found = F.filter(found, lambda m: F.length(F.regexp_extract(m["match"], ASSIGNMENT, 2)) >= 12)
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    tokens = F.filter(F.transform(matches(text, CANDIDATE), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["match"].alias("match"), encoding(m["match"]).alias("encoding"))),
        lambda m: m["encoding"].isNotNull())
    found = stored(docs.select(
        F.col(id_column), F.array_sort(F.concat(*[known(k, p) for k, p in enumerate((ASSIGNMENT, ACCESS_KEY, HEX_KEY))])).alias("base"),
        F.transform(tokens, lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), F.concat_ws(
                "-", m["encoding"], F.floor(F.log2((m["end"] - m["start"]).cast("double")))).alias("family"),
            randomness(m["match"], m["encoding"]).alias("p"))).alias("candidates")), "secrets")
    limits = _thresholds(found.select(F.explode("candidates").alias("c")).select("c.family", "c.p"), false_share)
    limit = F.create_map(*[F.lit(x) for pair in (limits or {"": 2.0}).items() for x in pair])
    random = F.filter("candidates", lambda c: (c["p"] >= limit[c["family"]]) & ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    random = F.transform(random, lambda c: F.struct(c["start"].alias("start"), F.lit(3).alias("kind"), c["end"].alias("end")))
    kinds = F.transform("base", lambda b: b["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select(id_column, *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(F.array_sort(F.concat("base", random))).alias("spans"))
