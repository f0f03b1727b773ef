"""Personal data in texts: fixed patterns, and names and secrets found by labelers whose reliability is estimated.

Everything runs as Spark SQL expressions. The driver only sees counts of vote
patterns and of feature values, whose number is fixed by the labelers.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peloton.llm.names import free_name

#: Kinds in the order in which spans with the same start are listed. Possessive repetition and the conditions
#: on what stands before a match only save work: the matches are the leftmost ones of the plain patterns.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Texts without these hold no match, and are not searched further.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "secret": "[0-9]", "person": r"\p{Lu}\p{Ll}+[ -]\p{Lu}\p{Ll}"}
#: What may be a secret: long runs without white space that mix in digits.
SECRET = r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{12,}+"
#: What may be a person's name: two to four capitalised words.
PERSON = r"(?<![\p{L}-])\p{Lu}\p{Ll}++(?:[ -]\p{Lu}\p{Ll}++){1,3}"
#: Names under which credentials are commonly stored.
CREDENTIAL_NAMES = ("access", "apikey", "auth", "bearer", "credential", "key", "passwd", "password", "pwd", "secret", "token")
#: Names of values that look random but give no access.
HARMLESS_NAMES = ("build", "checksum", "commit", "digest", "etag", "hash", "invoice", "isbn", "md5", "order", "revision", "serial", "sha", "uuid", "version")
#: How keys of widespread services start.
KEY_PREFIXES = ("AKIA", "AIza", "eyJ", "ghp_", "github_pat_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-")
#: Common given names in English, French, German and Spanish.
GIVEN_NAMES = (
    "Alexander", "Alice", "Ana", "Andreas", "Andrew", "Anna", "Antonio", "Barbara", "Camille", "Carlos", "Carmen", "Charles", "Charlotte",
    "Christine", "Claire", "Claudia", "Daniel", "David", "Elena", "Elizabeth", "Emily", "Emma", "Francisco", "Hans", "Isabel", "James", "Jan",
    "Javier", "Jean", "Jennifer", "Johannes", "John", "Jorge", "Joseph", "Juan", "Julia", "Karen", "Katharina", "Klaus", "Laura", "Linda", "Louis",
    "Luis", "Manuel", "Maria", "Marie", "Mark", "Martin", "Mary", "Michael", "Miguel", "Monika", "Nicolas", "Patricia", "Paul", "Peter", "Philippe",
    "Pierre", "Robert", "Sabine", "Sarah", "Sophie", "Stefan", "Susan", "Thomas", "Ursula", "William", "Wolfgang",
)
#: Forms of address before a name.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Monsieur", "Madame", "Sr", "Sra", "Señor", "Señora")
#: Words that introduce a name.
INTRODUCTIONS = (
    "name is", "name:", "named", "contact", "dear", "hello", "regards,", "signed", "signed by", "written by", "author:", "ich bin", "name ist",
    "liebe", "lieber", "gruß,", "je suis", "m'appelle", "cher", "chère", "me llamo", "soy", "querido", "querida",
)
#: Words in the names of places, bodies and days.
NOT_IN_PERSONS = (
    "Avenue", "Bank", "City", "College", "Company", "County", "Group", "Institute", "Island", "Lake", "Museum", "Park", "River", "Road", "School",
    "Square", "State", "States", "Street", "University", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday", "January",
    "February", "March", "April", "June", "July", "August", "September", "October", "November", "December",
)
#: Words that begin sentences and titles, not names.
OPENINGS = ("A", "An", "And", "At", "But", "For", "He", "If", "In", "It", "New", "On", "She", "That", "The", "These", "They", "This", "We", "When", "Das",
            "Der", "Die", "Ein", "Eine", "Im", "Les", "Le", "Une", "Un", "El", "Los", "Las", "Una")
#: Matches that are placed together.
STRETCH = 128
SPAN = "struct<start:int,end:int,kind:string,value:string,before:string>"


def located(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern as an array of spans, counted in code points, with 40 characters before each.

    The text between the matches gives their places. Matches are placed in
    stretches of STRETCH, since adding to an array copies it: so the time grows
    with the number of matches, not with its square.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("found")))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(
            start.alias("start"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            part["found"].alias("value"),
            F.right(part["gap"], F.lit(40)).alias("before"),
        )
        return F.when(part["found"].isNull(), done).otherwise(F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))

    def place(all_parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_parts), F.lit(1)), F.lit(STRETCH))

        def add_stretch(done: Column, first: Column) -> Column:
            at = F.coalesce(F.try_element_at(done, F.lit(-1))["at"], F.lit(0))
            start = F.struct(at.alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
            return F.concat(done, F.array(F.aggregate(F.slice(all_parts, first, F.lit(STRETCH)), start, add)))

        stretches = F.aggregate(firsts, F.array().cast(f"array<struct<at:int,spans:array<{SPAN}>>>"), add_stretch)
        return F.flatten(F.transform(stretches, lambda s: s["spans"]))

    # As the only element of an array, the parts are computed once and not for every stretch.
    spans = F.transform(F.array(parts), place)[0]
    return F.when(text.rlike(SIGNS[kind]), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weighed(place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        return F.when(place % 2 == 0, digit).otherwise(F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, place: total + weighed(place)) % 10 == 0


def is_valid(span: Column) -> Column:
    """Whether a match of one of the fixed patterns is what it looks like."""
    kind, value = span["kind"], span["value"]
    digits = _digits(value)
    parts = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
    return (
        F.when(kind == "ip", F.forall(parts, lambda part: (F.length(part) <= 3) & (F.substring(part, 1, 3).cast("int") <= 255)))
        .when(kind == "card", F.length(digits).between(12, 19) & _passes_luhn(F.substring(digits, 1, 19)))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def known_spans(text: Column) -> Column:
    """The valid matches of all fixed patterns, by start and then by kind."""
    found = F.filter(F.concat(*(located(text, kind, pattern) for kind, pattern in PATTERNS.items())), is_valid)
    order = F.create_map(*(F.lit(x) for pair in zip(PATTERNS, range(len(PATTERNS)), strict=True) for x in pair))
    keyed = F.transform(found, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("place"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


@dataclass(frozen=True)
class Voted:
    """A kind of personal data that no pattern settles.

    `votes` holds what each labeler says about a candidate: 1 yes, 0 no, -1 no
    opinion. `features` are small whole numbers that the final classifier sees.
    """

    pattern: str
    votes: Callable[[Column], list[Column]]
    features: Callable[[Column], list[Column]]


def any_of(words: tuple[str, ...]) -> str:
    """A pattern for any of the words, which hold no special characters but marks of punctuation."""
    return "(?:" + "|".join(words) + ")"


def secret_votes(span: Column) -> list[Column]:
    """Labelers of secrets: the form, the variety of characters, known prefixes, the name before, and how it is joined."""
    value, name = span["value"], F.lower(F.regexp_extract(span["before"], r"([A-Za-z_-]+)[^A-Za-z]*$", 1))
    looks_random = value.rlike("^[0-9a-f]{16,}$|^[0-9A-F]{16,}$") | (value.rlike("[a-z]") & value.rlike("[A-Z]") & (F.length(value) >= 16))
    only_digits = value.rlike("^[0-9-]+$")
    kinds = F.size(F.array_distinct(F.split(value, "")))
    return [
        F.when(only_digits, 0).when(looks_random, 1).otherwise(0),
        F.when(kinds < 8, 0).when((kinds >= 12) & (F.length(value) >= 20), 1).otherwise(-1),
        F.when(value.rlike("^" + any_of(KEY_PREFIXES)), 1).otherwise(-1),
        F.when(name.rlike(any_of(CREDENTIAL_NAMES)), 1).when(name == "", -1).otherwise(0),
        F.when(name.rlike(any_of(HARMLESS_NAMES)), 0).otherwise(-1),
        F.when(span["before"].rlike("[=:]\\s*[\"']?$"), 1).otherwise(0),
    ]


def secret_features(span: Column) -> list[Column]:
    """Length, changes between letters and digits, what stands before, and whether a value is assigned."""
    value = span["value"]
    changes = F.length(F.regexp_replace(F.regexp_replace(value, "[A-Za-z]+", "a"), "[0-9]+", "0"))
    return [
        F.least(F.floor(F.length(value) / 8), F.lit(5)),
        F.least(F.floor(changes / 4), F.lit(5)),
        F.when(span["before"].rlike("[\"'=:]$"), 2).when(span["before"].rlike("\\s$"), 1).otherwise(0),
        F.when(span["before"].rlike("=\\s*[\"']?$"), 1).otherwise(0),
    ]


def person_votes(span: Column) -> list[Column]:
    """Labelers of names: given names, forms of address, introductions, words of other names, and openings of sentences."""
    value, before = span["value"], span["before"]
    return [
        F.when(value.rlike(f"^(?:{any_of(TITLES)} )?{any_of(GIVEN_NAMES)}[ -]"), 1).otherwise(-1),
        F.when(value.rlike(f"^{any_of(TITLES)} ") | before.rlike(rf"(?<!\p{{L}}){any_of(TITLES)}\.? $"), 1).otherwise(-1),
        F.when(before.rlike(rf"(?i)(?<!\p{{L}}){any_of(INTRODUCTIONS)}\s*$"), 1).otherwise(-1),
        F.when(value.rlike(rf"(?<!\p{{L}}){any_of(NOT_IN_PERSONS)}(?!\p{{L}})"), 0).otherwise(-1),
        F.when(value.rlike(f"^{any_of(OPENINGS)}[ -]"), 0).otherwise(-1),
    ]


def person_features(span: Column) -> list[Column]:
    """What the labelers look at, the number of words, and whether a sentence may begin here."""
    opens = span["before"].rlike(r"(?:^|[.!?:\n])\s*$")
    return [*(vote + 1 for vote in person_votes(span)), F.size(F.split(span["value"], "[ -]")), F.when(opens, 1).otherwise(0)]


VOTED = {"secret": Voted(SECRET, secret_votes, secret_features), "person": Voted(PERSON, person_votes, person_features)}
#: Per kind and feature, the log-odds of each value. The first element holds the prior under the value 0.
Model = dict[str, list[dict[int, float]]]


def label_model(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability of each vote pattern to mean yes, by expectation-maximisation.

    Labelers are taken to err independently of each other. How often each one
    says yes, no or nothing about true and about false candidates, and the share
    of true ones, are estimated from the counts of the patterns alone, starting
    from labelers that are mostly right. Two imagined cases for each keep the
    rates away from 0 and 1.
    """
    if not patterns:
        return {}
    n, total = len(next(iter(patterns))), sum(patterns.values())
    first = {True: {1: 0.6, 0: 0.1, -1: 0.3}, False: {1: 0.1, 0: 0.6, -1: 0.3}}
    share, rates = 0.3, {truth: [first[truth]] * n for truth in first}
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in patterns:
            yes = math.log(share) + sum(math.log(rate[v]) for rate, v in zip(rates[True], votes, strict=True))
            no = math.log(1 - share) + sum(math.log(rate[v]) for rate, v in zip(rates[False], votes, strict=True))
            belief[votes] = 1 / (1 + math.exp(min(no - yes, 700)))
        share = (sum(c * belief[p] for p, c in patterns.items()) + 1) / (total + 2)
        for truth in rates:
            weights = {p: c * (belief[p] if truth else 1 - belief[p]) for p, c in patterns.items()}
            cases = sum(weights.values()) + 2
            rates[truth] = [
                {v: (sum(w for p, w in weights.items() if p[i] == v) + 2 * start) / cases for v, start in first[truth].items()} for i in range(n)
            ]
    return belief


def train(counts: dict[tuple[tuple[int, ...], tuple[int, ...]], int]) -> list[dict[int, float]]:
    """The classifier of one kind, from how often each pair of votes and features occurs."""
    patterns: dict[tuple[int, ...], int] = {}
    for (votes, _), count in counts.items():
        patterns[votes] = patterns.get(votes, 0) + count
    belief = label_model(patterns)
    sums: dict[tuple[int, int], tuple[float, float]] = {(0, 0): (0.0, 0.0)}
    for (votes, features), count in counts.items():
        for key in enumerate((0, *features)):
            yes, no = sums.get(key, (0.0, 0.0))
            sums[key] = yes + count * belief[votes], no + count * (1 - belief[votes])
    odds = {key: math.log((yes + 0.5) / (no + 0.5)) for key, (yes, no) in sums.items()}
    prior = odds[0, 0]
    places = 1 + max(place for place, _ in odds)
    return [{0: prior}] + [{v: w - prior for (place, v), w in odds.items() if place == i} for i in range(1, places)]


def fit(docs: DataFrame) -> Model:
    """Train the span classifiers on all candidates of the documents. The driver sees one row per pair of votes and features."""
    text = F.coalesce("text", F.lit(""))
    span = F.col("span")
    spans = docs.select(F.explode(F.concat(*(located(text, kind, voted.pattern) for kind, voted in VOTED.items()))).alias("span"))

    def numbers(of: Callable[[Voted], list[Column]]) -> Column:
        return F.coalesce(*(F.when(span["kind"] == kind, F.array(*(c.cast("int") for c in of(voted)))) for kind, voted in VOTED.items()))

    seen = spans.select(span["kind"].alias("kind"), numbers(lambda v: v.votes(span)).alias("votes"), numbers(lambda v: v.features(span)).alias("features"))
    counts: dict[str, dict] = {kind: {} for kind in VOTED}
    for r in seen.groupBy("kind", "votes", "features").count().collect():
        counts[r.kind][tuple(r.votes), tuple(r.features)] = r["count"]
    return {kind: train(seen_) for kind, seen_ in counts.items() if seen_}


def voted_spans(text: Column, kind: str, model: Model) -> Column:
    """Candidates that the trained classifier takes for what they look like; none for a kind without a classifier."""
    if kind not in model:
        return F.array().cast(f"array<{SPAN}>")
    prior, *weights = model[kind]

    def odds(span: Column) -> Column:
        total = F.lit(prior[0])
        for value, known in zip(VOTED[kind].features(span), weights, strict=True):
            weight = F.lit(-1.0)  # values that no candidate had in training count against it
            for number, w in known.items():
                weight = F.when(value == number, w).otherwise(weight)
            total += weight
        return total

    return F.filter(located(text, kind, VOTED[kind].pattern), lambda s: odds(s) > 0)


def find_personal_data(docs: DataFrame, model: Model | None = None, known: str = "_known", spans: str = "_spans") -> DataFrame:
    """Add two columns to the documents: `known`, the spans of the fixed patterns, and `spans`, these, secrets and names.

    Columns of these names are replaced, and all others stay. Secrets never
    replace a known span; one that touches a known span is left out, and so is a
    name that touches either. A null text counts as empty, an empty table gives
    an empty result, and repeated rows are searched one by one. Without a model,
    one is trained on the documents themselves.
    """
    model = fit(docs) if model is None else model
    text, more = F.coalesce("text", F.lit("")), free_name(docs, "_more")
    found = docs.withColumn(known, known_spans(text)).withColumn(spans, F.col(known))
    for kind in VOTED:
        found = found.withColumn(more, voted_spans(text, kind, model))
        apart = F.filter(more, lambda s: ~F.exists(spans, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
        both = F.array_sort(F.concat(spans, apart), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(0))
        found = found.withColumn(spans, F.when(F.size(apart) == 0, F.col(spans)).otherwise(both))
    return found.drop(more)


def count_of(spans: str, kind: str) -> Column:
    """How many spans of a column are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, such as <email>.

    All columns stay; only the text changes. Overlapping spans are masked together, under the first one's kind.
    """

    def mask(done: Column, span: Column) -> Column:
        text = F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"]), F.lit("<"), span["kind"], F.lit(">"))
        inside = span["start"] < done["at"]
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(inside, done["text"]).otherwise(text).alias("text"),
        )

    known, spans = free_name(docs, "_known"), free_name(docs, "_spans")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = F.aggregate(spans, start, mask, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    found = find_personal_data(docs, model, known, spans)
    return found.withColumn("text", F.when(F.size(spans) > 0, rest).otherwise(F.col("text"))).select(*docs.columns)
