"""Personal data in texts: fixed patterns, and spans that weak labelers agree on.

E-mail addresses, IP addresses, payment cards and telephone numbers follow patterns
that decide alone.  Credentials, personal numbers and names do not: anything that may
be one is a candidate, and several labelers vote on it, by its form, by word lists and
by what stands before and after.  No labeler is right every time.  How often each is
follows from how they agree (expectation-maximisation), which gives every combination of
votes a probability.  These probabilities train the final classifier, which judges a
candidate by its shape and its surroundings and so also settles those that no labeler
knows.

Everything is a column expression.  Texts are read row by row without a shuffle; only
counts of vote combinations and of a fixed number of features leave the tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlake.llm.storage import stored

#: Patterns that decide alone.  Starts are restricted so that a long run of letters or
#: digits is tried once and not again from each of its characters.
FIXED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: An IP address with no part above 255.
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"

#: What may be a credential, a personal number or a name.
CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_+/=.@-])[A-Za-z0-9_+/=-]{16,}+(?![.@][A-Za-z0-9])",
    "number": r"(?<![0-9A-Za-z.+-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}+(?![0-9A-Za-z])",
    "name": r"(?<![\p{L}'’-])\p{Lu}\p{Ll}++(?:\x20\p{Lu}\.)?\x20\p{Lu}\p{Ll}++(?![\p{L}'’-])",
}
KINDS = [*FIXED, *CANDIDATES]

#: Word lists and forms of the labelers, for each kind: what speaks for it and what against it.
FORMS = {
    "secret": (r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|(?:sk|pk|ghp|gho|xoxb|AKIA|eyJ)[-_A-Za-z0-9]{12,})$",
               r"^(?:[^0-9]*|[^A-Za-z]*|.*[A-Za-z]{4,}[-_/][A-Za-z]{4,}.*)$"),
    "number": (r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})$",
               r"^(?:[0-9]{4}[-.][0-9]{2}[-.][0-9]{2}.*|[0-9]{1,3}(?:[ .][0-9]{3})+|[0-9]+\.[0-9]+)$"),
    "name": (r"^\p{Lu}\p{Ll}+ \p{Lu}\. \p{Lu}\p{Ll}+$", r"(?:^|\s)\p{Lu}\p{Ll}{0,1}(?:\s|$)"),
}
KNOWN = {
    "secret": (r"^(?:ghp_|gho_|github_pat_|xoxb-|AKIA|eyJ)", r"(?i)(?:example|sample|xxxx|0000|1234567|abcdef)"),
    "number": (r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$", r"^97[89]"),
    "name": (
        r"^(?:Alice|Anna|Carlos|Charles|Daniel|David|Elena|Elizabeth|Emily|Emma|Hans|James|Jane|Jean|Jennifer|John|"
        r"José|Juan|Julia|Karl|Laura|Linda|Luis|Maria|María|Marie|Mark|Mary|Michael|Paul|Peter|Pierre|Robert|Sarah|"
        r"Sofia|Susan|Thomas|William)\b",
        r"\b(?:The|This|That|New|North|South|East|West|Saint|San|Los|Las|Monday|Tuesday|Wednesday|Thursday|Friday|"
        r"Saturday|Sunday|January|February|March|April|May|June|July|August|September|October|November|December|"
        r"Street|City|University|Version|License|Der|Die|Das|El|La|Le|Les)\b"),
}
BEFORE = {
    "secret": (r"(?i)(?:token|secret|passw(?:or)?d|pwd|api.?key|access.?key|bearer|credential)\W{0,6}$",
               r"(?i)(?:commit|sha-?[0-9]*|md5|hash|checksum|digest|uuid|etag|revision)\W{0,6}$"),
    "number": (r"(?i)(?:call|phone|tel|telephone|mobile|cell|fax|ssn|social security|passport|account|iban)\W{0,6}$",
               r"(?i)(?:page|version|isbn|issn|doi|chapter|section|no|nr|[$€£])\W{0,6}$"),
    "name": (r"(?:\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Señor|Señora|Monsieur|Madame)\.?|\bDear|\bname is|\bnamed) $",
             r"(?:[.!?]\s*|\n|^)$"),
}
AFTER = {
    "secret": (r"^[\"'`]", r"^[/\\.]"),
    "number": (r"^,? ?(?:ext|x[0-9])", r"^ ?(?:%|km|kg|mm|EUR|USD|million)"),
    "name": (r"^,? (?:said|says|wrote|told|born|aged)\b", r"^ (?:\p{Lu}|Street|Avenue|University|Inc|Ltd|GmbH)"),
}
LABELERS = [FORMS, KNOWN, BEFORE, AFTER]

#: Characters before and after a candidate that labelers and classifier see.
CONTEXT = 40
#: Features of the classifier are hashed to this many places.
PLACES = 1024
#: What a labeler's votes against, none, for are taken to mean before any is counted,
#: for a wrong and for a right candidate, and how many candidates that is worth.
WRONG, RIGHT, BELIEF = (0.35, 0.6, 0.05), (0.05, 0.6, 0.35), 20.0
ROUNDS = 25


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), body), 0)


def _running_totals(lengths: Column, block: int = 1000) -> Column:
    """The sum up to and including each of ``lengths``; blocks keep long arrays from taking quadratic time."""
    add = lambda values: F.aggregate(values, F.lit(0), lambda total, value: total + value)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / block).cast("int")),
                         lambda k: F.slice(lengths, k * block + 1, F.lit(block)))
    start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("all"))
    return F.aggregate(blocks, start, lambda done, own: F.struct(
        (done["sum"] + add(own)).alias("sum"),
        F.concat(done["all"], F.transform(own, lambda _, i: done["sum"] + add(F.slice(own, F.lit(1), i + 1)))).alias("all"),
    ), lambda done: done["all"])


def find(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` from left to right: ``start``, ``stop`` (code points, stop excluded), ``found``,
    and up to CONTEXT characters ``before`` and ``after``, at most to the next match."""
    def matches(between: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        lengths = F.flatten(F.zip_with(
            between, found, lambda gap, match: F.array(F.length(gap), F.coalesce(F.length(match), F.lit(0)))))
        return _let(_running_totals(lengths), lambda ends: F.transform(found, lambda match, i: F.struct(
            F.get(ends, 2 * i).alias("start"), F.get(ends, 2 * i + 1).alias("stop"), match.alias("found"),
            F.substring(F.get(between, i), -CONTEXT, CONTEXT).alias("before"),
            F.substring(F.get(between, i + 1), 1, CONTEXT).alias("after"))))

    nothing = F.array().cast("array<struct<start:int,stop:int,found:string,before:string,after:string>>")
    return F.when(text.rlike(pattern), _let(F.split(text, pattern, -1), matches)).otherwise(nothing)


def _fixed_spans(text: Column, kind: str) -> Column:
    digits = lambda found: F.regexp_replace(found, "[^0-9]", "")
    valid = {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span["found"].rlike(IP_PARTS),
        "card": lambda span: F.length(digits(span["found"])).between(12, 19) & F.call_function("luhn_check", digits(span["found"])),
        "phone": lambda span: F.length(digits(span["found"])).between(9, 15),
    }[kind]
    return F.filter(find(text, FIXED[kind]), valid)


def _span(span: Column, kind: Column) -> Column:
    return F.struct(span["start"].alias("start"), kind.alias("rank"), span["stop"].alias("stop"))


def _votes(span: Column, kind: str) -> Column:
    """One vote of every labeler: 0 against, 1 none, 2 for."""
    seen = [span["found"], span["found"], span["before"], span["after"]]
    return F.array(*(
        F.when(text.rlike(rules[kind][1]), 0).when(text.rlike(rules[kind][0]), 2).otherwise(1)
        for text, rules in zip(seen, LABELERS)))


def _features(span: Column) -> Column:
    """Places of what the classifier looks at: shape, length, the word before and the characters around."""
    shape = reduce(lambda text, rule: F.regexp_replace(text, *rule), [
        (r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]+", "9"), ("(?:[Aa]9|9[Aa])+9?", "x")], span["found"])
    features = [
        F.substring(shape, 1, 20), F.floor(F.log2(F.length(span["found"]) + 1)).cast("string"),
        F.lower(F.regexp_extract(span["before"], r"([\p{L}0-9]*)[^\p{L}0-9]*$", 1)),
        F.substring(span["before"], -2, 2), F.substring(span["after"], 1, 1)]
    return F.array(*(F.pmod(F.xxhash64(F.lit(i), feature), F.lit(PLACES)).cast("int")
                     for i, feature in enumerate(features)))


def _candidates(text: Column, kind: str, taken: Column) -> Column:
    """Candidates of one kind that overlap none of the ``taken`` spans, with votes and features."""
    free = F.filter(find(text, CANDIDATES[kind]), lambda span: ~F.exists(
        taken, lambda other: (other["start"] < span["stop"]) & (span["start"] < other["stop"])))
    return F.transform(free, lambda span: F.struct(
        span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), span["stop"].alias("stop"),
        _votes(span, kind).alias("votes"), _features(span).alias("features")))


def _vote_probabilities(patterns: Column) -> Column:
    """The probability that a candidate is right, for each of ``patterns`` (votes, n).

    Starts from the beliefs above; then the labelers' reliabilities follow from the
    probabilities and the probabilities from the reliabilities, ROUNDS times.
    """
    def rates(weights: Column, belief: tuple[float, ...]) -> Column:
        """How often each labeler gives each vote, over candidates with these weights."""
        total = _sum(weights) + BELIEF
        return F.transform(F.sequence(F.lit(0), F.lit(len(LABELERS) - 1)), lambda labeler: F.array(*(
            (BELIEF * share + _sum(F.zip_with(patterns, weights, lambda pattern, weight: F.when(
                F.get(pattern["votes"], labeler) == vote, weight).otherwise(0.0)))) / total
            for vote, share in enumerate(belief))))

    def judged(model: Column) -> Column:
        return F.transform(patterns, lambda pattern: 1 / (1 + F.exp(-F.aggregate(
            F.transform(pattern["votes"], lambda vote, labeler: F.ln(
                F.get(F.get(model["right"], labeler), vote) / F.get(F.get(model["wrong"], labeler), vote))),
            model["odds"], lambda total, part: total + part))))

    def again(probabilities: Column) -> Column:
        right = F.zip_with(patterns, probabilities, lambda pattern, p: pattern["n"] * p)
        wrong = F.zip_with(patterns, probabilities, lambda pattern, p: pattern["n"] * (1 - p))
        return _let(F.struct(right.alias("right"), wrong.alias("wrong")), lambda weights: _let(
            F.struct(rates(weights["right"], RIGHT).alias("right"), rates(weights["wrong"], WRONG).alias("wrong"),
                     F.ln((_sum(weights["right"]) + 1) / (_sum(weights["wrong"]) + 1)).alias("odds")), judged))

    believed = F.struct(
        *(F.transform(F.sequence(F.lit(0), F.lit(len(LABELERS) - 1)), lambda _: F.array(*map(F.lit, belief))).alias(name)
          for name, belief in (("right", RIGHT), ("wrong", WRONG))), F.lit(0.0).alias("odds"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), _let(believed, judged), lambda now, _: again(now))


def judge_votes(candidates: DataFrame) -> DataFrame:
    """``rank``, ``votes``, ``n`` and the probability ``right`` of every combination of votes.

    There are at most 3 to the power of the number of labelers per kind, whatever the data.
    """
    patterns = candidates.groupBy("rank", "votes").agg(F.count("*").cast("double").alias("n"))
    per_kind = patterns.groupBy("rank").agg(F.array_sort(F.collect_list(F.struct("votes", "n"))).alias("patterns"))
    return per_kind.select("rank", F.explode(F.arrays_zip(
        "patterns", _vote_probabilities(F.col("patterns")).alias("right"))).alias("_judged")).select(
        "rank", "_judged.patterns.*", "_judged.right")


def train_classifier(candidates: DataFrame) -> DataFrame:
    """For each kind (``rank``) a ``bias`` and PLACES ``weights``: the log odds that a candidate is right.

    Every candidate counts as right and as wrong by its votes' probability.
    """
    judged = candidates.join(F.broadcast(judge_votes(candidates)), ["rank", "votes"])
    counts = judged.select("rank", "right", F.explode("features").alias("place")).groupBy("rank", "place").agg(
        F.sum("right").alias("right"), F.sum(1 - F.col("right")).alias("wrong"))
    totals = F.aggregate("counts", F.struct(F.lit(1.0).alias("right"), F.lit(1.0).alias("wrong")), lambda total, one: F.struct(
        (total["right"] + one["right"]).alias("right"), (total["wrong"] + one["wrong"]).alias("wrong")))
    share = F.col("totals.right") / (F.col("totals.right") + F.col("totals.wrong"))
    seen = lambda place: F.get(F.filter("counts", lambda one: one["place"] == place), 0)
    weight = lambda one: F.coalesce(
        F.ln((one["right"] + share) / (one["wrong"] + 1 - share)) - F.ln(share / (1 - share)), F.lit(0.0))
    return counts.groupBy("rank").agg(F.collect_list(F.struct("place", "right", "wrong")).alias("counts")).withColumn(
        "totals", totals).select("rank", F.ln(share / (1 - share)).alias("bias"), F.transform(
            F.sequence(F.lit(0), F.lit(PLACES - 1)), lambda place: weight(seen(place))).alias("weights"))


def _score(candidate: Column, model: Column) -> Column:
    """The classifier's probability that ``candidate`` is right."""
    return 1 / (1 + F.exp(-(model["bias"] + _sum(F.transform(
        candidate["features"], lambda place: F.get(model["weights"], place))))))


def _listed(spans: Column) -> Column:
    """``kind:start:stop`` of each span, by start, then kind, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda span: F.concat_ws(
        ":", F.get(kinds, span["rank"]), span["start"], span["stop"])), ",")


def find_personal_data(documents: DataFrame, min_score: float = 0.9) -> DataFrame:
    """``documents`` (text) with the personal data in every text.

    Adds ``fixed_spans`` (e-mail addresses, IP addresses with parts up to 255, card
    numbers that pass the check digit, telephone numbers with a country code) and
    ``spans`` (these, and the credentials, personal numbers and names that score at
    least ``min_score``), both as ``kind:start:stop`` joined by commas, in code points;
    and ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``.  The text itself is left out.

    A null text counts as empty; repeated rows are judged alike.  Columns of these names
    in the input are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    fixed = {f"_{kind}": F.transform(_fixed_spans(text, kind), lambda span: _span(span, F.lit(KINDS.index(kind))))
             for kind in FIXED}
    read = documents.withColumns(fixed).withColumn("_fixed", F.concat(*fixed)).withColumn("_maybe", F.concat(*(
        _candidates(text, kind, F.col("_fixed")) for kind in CANDIDATES)))
    read = stored(read.withColumns({f"n_{kind}": F.size(f"_{kind}").cast("long") for kind in FIXED}).drop("text", *fixed),
                  "personal-data")
    model = train_classifier(read.select(F.explode("_maybe").alias("_one")).select("_one.*"))
    # One row per kind, of a fixed size: it is sent to every task as a constant.
    models = {row["rank"]: row for row in model.collect()}
    known = F.array(*(
        F.struct(F.lit(float(models[rank]["bias"]) if rank in models else -100.0).alias("bias"),
                 F.from_json(F.lit(str(models[rank]["weights"] if rank in models else [0.0] * PLACES)), "array<double>").alias("weights"))
        for rank in map(KINDS.index, CANDIDATES)))
    likely = F.filter("_maybe", lambda one: _score(one, F.get(known, one["rank"] - len(FIXED))) >= min_score)
    return read.withColumns({
        "fixed_spans": _listed(F.col("_fixed")),
        "spans": _listed(F.concat("_fixed", F.transform(likely, lambda one: _span(one, one["rank"])))),
    }).drop("_fixed", "_maybe")
