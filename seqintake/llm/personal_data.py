"""Personal data in texts, found by patterns and by labelers that are weighed without labels.

Four kinds are defined exactly by a pattern and a test: e-mail addresses, IP
addresses, card numbers and phone numbers. Every such span counts. Looser
patterns propose further candidates: passwords and keys, phone numbers without
a country code, identity numbers and spelled-out addresses.

On every candidate several labelers vote: strict shapes (regular expressions),
known names (gazetteers) and words before it that speak for or against personal
data. No single one is reliable. Expectation-maximisation estimates from their
agreement how far each can be trusted for each kind, and a logistic classifier
of votes, kind and length is then trained on the resulting probabilities.
Candidates that it accepts count too.

All work on texts is Spark SQL. Python sees only how often each pattern of
votes occurs, a table whose size the number of labelers bounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqintake.llm.frames import checkpointed, table

# Possessive loops, and no start inside a run that cannot match, keep long runs linear.
LOCAL = "A-Za-z0-9._%+-"
BASE = {
    "email": (rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
           r"forall(split(found, '[.]'), part -> length(ltrim('0', part)) < 4 AND int(concat('0', right(part, 3))) <= 255)"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){12,}+",
             "length(regexp_replace(found, '[ -]', '')) <= 19 AND luhn_check(regexp_replace(found, '[ -]', ''))"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "length(regexp_replace(found, '[^0-9]', '')) BETWEEN 9 AND 15"),
}
KEYS = "password passwd passphrase pwd secret token api_key apikey api-key access_key private_key".split()
LOOSE = (rf"(?i)\b(?:{'|'.join(KEYS)})[\x20]?[=:][\x20]?[^\s,;]{{6,}}+"
         r"|(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
         r"|(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
         r"|(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+[\x20]?[\[(]at[\])][\x20]?[A-Za-z0-9-]++(?:(?:\.|[\x20]?[\[(]dot[\])][\x20]?)[A-Za-z0-9-]++)++")
LOOSE_KIND = """CASE WHEN found RLIKE '^[0-9]{3}-[0-9]{2}-[0-9]{4}$' THEN 'identity'
  WHEN found RLIKE '^[(]?[0-9]{3}[)]?[ .-]' THEN 'local_phone'
  WHEN found RLIKE '(?i)[\\\\[(]at[\\\\])]' THEN 'spelled_email' ELSE 'secret' END"""
DOMAINS = "com org net edu gov io de fr es uk eu info".split()
CUES = ("mail call phone tel telephone fax mobile contact reach card visa credit account password login "
        "user key token server address ip host ssn identity id").split()
OTHER_CUES = "order invoice version release build part item model serial ref reference isbn sku ticket example sample".split()
CUE_REACH = 40

LABELERS = {
    "shape": """CASE kind WHEN 'secret' THEN found RLIKE '^[^=:]*[=:] ?(?=[^ ]*[0-9])(?=[^ ]*[A-Za-z])[^ ]{8,}$'
        WHEN 'identity' THEN NOT found RLIKE '^(000|666|9)|-00-|-0000$'
        WHEN 'local_phone' THEN found RLIKE '^[(]?[2-9]' ELSE true END""",
    "gazetteer": f"""CASE WHEN kind IN ('email', 'spelled_email')
        THEN lower(regexp_extract(found, '([A-Za-z]+)$', 1)) IN ({', '.join(map(repr, DOMAINS))})
        WHEN kind = 'secret' THEN lower(regexp_extract(found, '^([A-Za-z_-]+)', 1)) IN ({', '.join(map(repr, KEYS))})
        WHEN kind = 'card' THEN found RLIKE '^(4|5[1-5]|2[2-7]|3[47]|6)' ELSE NOT found RLIKE '^0' END""",
    "context": rf"before RLIKE '(?i)\\b({'|'.join(CUES)})\\b[^.!?]*$'",
    "no_other_meaning": rf"NOT before RLIKE '(?i)\\b({'|'.join(OTHER_CUES)})\\b[^.!?]*$'",
    "alone": "NOT before RLIKE '[A-Za-z0-9_]$'",
    "varied": "length(regexp_replace(found, '[^0-9A-Za-z]', '')) > 2 * (length(found) - length(trim(TRAILING right(found, 1) FROM found)))",
}


def _bound(sql: str, **names: str) -> str:
    """``sql`` with names that stand for other SQL, each computed once."""
    for name, value in names.items():
        sql = f"transform(array({value}), {name} -> {sql})[0]"
    return sql


SPANS = "CAST(array() AS array<struct<kind:string,start:int,end:int,found:string,before:string>>)"


def _located(pattern: str, kind: str, valid: str) -> str:
    """SQL for an array of ``kind, start, end, found, before`` of a pattern's matches that pass a test.

    Positions count code points from 0, with the end excluded. They follow from
    the lengths of the matches and of the text between them.
    """
    quoted = pattern.replace("\\", "\\\\")
    step = _bound(f"""named_struct('at', start + length(found), 'spans', IF({valid}, concat(state.spans, array(
        named_struct('kind', {kind}, 'start', start, 'end', start + length(found), 'found', found,
                     'before', right(gap, {CUE_REACH})))), state.spans))""", start="state.at + length(gap)", found="m.found", gap="m.gap")
    spans = f"""IF(size(matches) = 0, {SPANS}, aggregate(
        zip_with(matches, slice(split(body, '{quoted}', -1), 1, size(matches)), (x, y) -> named_struct('found', x, 'gap', y)),
        named_struct('at', 0, 'spans', {SPANS}), (state, m) -> {step}, state -> state.spans))"""
    return _bound(spans, matches=f"regexp_extract_all(body, '{quoted}', 0)")


def candidates(documents: DataFrame) -> DataFrame:
    """Adds ``base`` and ``loose``, arrays of spans; both are empty for null texts.

    Loose candidates that overlap a base span are left out, but for secrets: a
    base span inside a secret covers only part of it.
    """
    base = ", ".join(_located(pattern, f"'{kind}'", valid) for kind, (pattern, valid) in BASE.items())
    clear = "filter(loose, c -> c.kind = 'secret' OR NOT exists(base, b -> b.start < c.end AND c.start < b.end))"
    return (documents.withColumn("body", F.coalesce("text", F.lit("")))
            .withColumn("base", F.expr(f"concat({base})"))
            .withColumn("loose", F.expr(_located(LOOSE, LOOSE_KIND, "true")))
            .withColumn("loose", F.expr(clear)).drop("body"))


def _inside(share: float) -> float:
    """``share``, kept off 0 and 1, which would leave no doubt."""
    return min(0.99, max(0.01, share))


def reliabilities(counts: dict[tuple[int, ...], float], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """The probability that each pattern of votes means a true span, by expectation-maximisation.

    Labelers are taken to err independently, each at its own rates for true and
    false spans. Starts from the share of votes in favour. Labelers that always
    vote alike can't tell spans apart and count in that start only.
    """
    belief = {v: (sum(v) + 0.5) / (len(v) + 1) for v in counts}
    total = sum(counts.values())
    telling = [i for i in range(len(next(iter(counts)))) if len({v[i] for v in counts}) > 1]
    for _ in range(rounds):
        true = sum(n * belief[v] for v, n in counts.items())
        prior = _inside(true / total)
        rates = []
        for i in telling:
            yes = sum(n * belief[v] for v, n in counts.items() if v[i])
            no = sum(n * (1 - belief[v]) for v, n in counts.items() if v[i])
            rates.append((_inside(yes / true), _inside(no / (total - true))))
        for v in counts:
            odds = math.log(prior / (1 - prior)) + sum(
                math.log(p / q) if v[i] else math.log((1 - p) / (1 - q)) for i, (p, q) in zip(telling, rates))
            belief[v] = 1 / (1 + math.exp(-max(-20.0, min(20.0, odds))))
    return belief


def classifier(rows: Sequence[tuple[tuple[float, ...], float, float]], steps: int = 400) -> list[float]:
    """Logistic weights, the offset last, from ``(features, probability, count)`` rows, by gradient descent."""
    weights = [0.0] * (len(rows[0][0]) + 1)
    total = sum(n for *_, n in rows)
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for features, wanted, n in rows:
            z = weights[-1] + sum(w * x for w, x in zip(weights, features))
            error = (1 / (1 + math.exp(-max(-30.0, min(30.0, z)))) - wanted) * n / total
            for i, x in enumerate((*features, 1.0)):
                slope[i] += error * x
        weights = [w - 2.0 * g for w, g in zip(weights, slope)]
    return weights


KINDS = (*BASE, "secret", "local_phone", "identity", "spelled_email")
LONG = "length(found) > 12"


def fit(found: DataFrame) -> list[float]:
    """Weights of the span classifier for the spans that ``candidates`` gives."""
    spans = found.select(F.explode(F.concat("base", "loose")).alias("span")).select("span.*")
    votes = [F.coalesce(F.expr(rule), F.lit(False)).cast("int").alias(name) for name, rule in LABELERS.items()]
    counts = spans.select("kind", F.expr(LONG).cast("int").alias("long"), *votes).groupBy("kind", "long", *LABELERS).count().collect()
    if not counts:
        return [0.0] * (len(LABELERS) + len(KINDS) + 2)
    by_kind: dict[str, dict[tuple[int, ...], float]] = {}
    for row in counts:
        of_kind = by_kind.setdefault(row.kind, {})
        votes = tuple(row[name] for name in LABELERS)
        of_kind[votes] = of_kind.get(votes, 0) + row["count"]
    belief = {kind: reliabilities(of_kind) for kind, of_kind in by_kind.items()}
    # Kinds weigh alike, or the frequent ones would drown what tells in rare ones.
    return classifier([((*(row[name] for name in LABELERS), *(float(row.kind == k) for k in KINDS), row.long),
                        belief[row.kind][tuple(row[name] for name in LABELERS)], row["count"] / sum(by_kind[row.kind].values()))
                       for row in counts])


def accepted(found: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``found`` without the loose spans that the classifier turns down."""
    features = [*LABELERS.values(), *(f"kind = '{k}'" for k in KINDS), LONG]
    score = " + ".join(f"IF({rule}, {w:.6f}D, 0D)" for rule, w in zip(features, weights))
    rule = _bound(f"{score} + {weights[-1]:.6f}D > 0", kind="span.kind", found="span.found", before="span.before")
    return found.withColumn("loose", F.expr(f"filter(loose, span -> {rule})"))


def redacted(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``documents`` with each span in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Spans that overlap are replaced together. Texts without spans stay as they are,
    and so do all other columns, whatever their names.
    """
    blank = """aggregate(array_sort(transform(concat(base, loose), s -> struct(s.start, s.end, s.kind))),
      named_struct('at', 0, 'clean', ''), (state, s) -> named_struct('at', greatest(state.at, s.end), 'clean', concat(state.clean,
        IF(s.start >= state.at, concat(substring(text, state.at + 1, s.start - state.at), '[', upper(s.kind), ']'), ''))),
      state -> concat(state.clean, substring(text, state.at + 1)))"""
    marked = accepted(candidates(documents.select("text", F.struct(*documents.columns).alias("row"))), weights)
    clean = F.when(F.size("base") + F.size("loose") > 0, F.expr(blank)).otherwise(F.col("text"))
    return marked.select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def find_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the personal data in every document of ``documents``.

    ``base_sha256`` is the digest of the spans of the four exact kinds and
    ``spans`` lists all spans as ``kind:start:end``, by kind, then position.
    """
    found = checkpointed(candidates(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"bigint(size(filter(base, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in BASE]
    return accepted(found, fit(found)).select(
        "doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", F.array_sort("loose"))).alias("spans"))
