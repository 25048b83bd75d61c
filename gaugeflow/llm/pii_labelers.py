"""Candidate spans of personal data, and the rules that vote on them. All of it is plain SQL.

The patterns are for Java. They are possessive, and start only where a run of their characters
starts, so that matching needs no deep recursion and stays linear in very long texts.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    forall,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from gaugeflow.llm.arrays import let, prefix_scan

CONTEXT_CHARACTERS = 32
NEVER_MATCH_PATTERN = "^(?!)"

# Gazetteers: common given names and surnames, mail providers, and prefixes of API keys.
GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andrew|Anna|Antonio|Carlos|Carmen|Claire|Daniel|David|Elizabeth|Emily|Emma|"
    "Fatima|Hans|James|Jane|Jean|Jennifer|John|José|Juan|Julia|Klaus|Laura|Linda|Luis|Maria|"
    "María|Marie|Mary|Michael|Mohammed|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Susan|"
    "Thomas|Ursula|William"
)
SURNAMES = (
    "Ali|Bernard|Brown|Chen|Davis|Doe|Dubois|Durand|Fernández|Fischer|Garcia|García|González|"
    "Johnson|Jones|Khan|Kim|Lee|López|Martin|Martínez|Meyer|Miller|Moreau|Müller|Nguyen|Patel|"
    "Rodríguez|Schmidt|Schneider|Singh|Smith|Taylor|Wang|Weber|Williams|Wilson"
)
MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|mail|orange|outlook|proton|web|yahoo"
KEY_PREFIXES = "AIza|AKIA|ASIA|eyJ|gh[pousr]_|glpat-|sk[-_]|xox[abp]-"

# Words that introduce a person, words of names that are no person's, and words after which a
# number is nobody's own.
NAME_CUES = "Author|By|Contact|Dear|Dr|Frau|Herr|Madame|Miss|Monsieur|Mr|Mrs|Ms|Name|Prof|Sr|Sra"
NON_PERSON_WORDS = "Avenue|Bank|Company|Inc|Lake|License|Public|River|Road|School|Street|The|University"
NON_PII_CUES = (
    "build|checksum|commit|invoice|isbn|md5|order|release|serial|sha1|sha256|version"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return F.length(_extract_digits(value)).between(14, 19) & passes


def _is_iban(value: Column) -> Column:
    def shift_in(rest: Column, character: Column) -> Column:
        return concat(rest.cast("string"), conv(character, 36, 10)).cast("int") % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), shift_in) == 1


def _looks_random(value: Column) -> Column:
    return regexp_count(value, lit("[0-9][A-Za-z]|[A-Za-z][0-9]|[!#$%&*@]")) >= 2


@dataclass(frozen=True)
class PiiKind:
    """A kind of personal data: what proposes its spans, and what each labeler looks for.

    Only texts with a character of `hint` are searched. If the kind is `strict`, a valid span is
    personal data whatever the other labelers say.
    """

    name: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    usual_form: str
    listed: str
    listed_harmless: str
    cues: str
    strict: bool = False


PII_KINDS = (
    PiiKind(
        "email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=lambda value: lit(True),
        usual_form=r"^[A-Za-z][^@]*+@.*\.[A-Za-z]{2,12}$",
        listed=rf"(?i)@({MAIL_PROVIDERS})\.",
        listed_harmless="(?i)^(admin|info|no-?reply|sales|support)@",
        cues="contact|e-?mail|from|mailto|write",
        strict=True,
    ),
    PiiKind(
        "ip",
        hint="0-9",
        pattern=r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
        is_valid=lambda value: forall(
            split(value, r"\."),
            lambda part: part.rlike("^0*+(25[0-5]|2[0-4].|1?.?.?)$"),
        ),
        usual_form=r"^[1-9][0-9]{1,2}(\.(0|[1-9][0-9]{0,2})){3}$",
        listed=NEVER_MATCH_PATTERN,
        listed_harmless=r"^(0|10|127|192\.168|255)\.",
        cues="address|client|host|ip|login|server",
        strict=True,
    ),
    PiiKind(
        "card",
        hint="0-9",
        pattern="[0-9](?:[ -]?[0-9]){12,}+",
        is_valid=_is_card,
        usual_form="^[0-9]{4}([ -][0-9]{4}){3}$",
        listed="^(3[47]|4|5[1-5]|6011)",
        listed_harmless="^(0|97[89])",
        cues="amex|card|carte|kreditkarte|mastercard|tarjeta|visa",
        strict=True,
    ),
    PiiKind(
        "phone",
        hint="0-9",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=lambda value: F.length(_extract_digits(value)).between(10, 15),
        usual_form=r"^\+[0-9]{1,3} \(?[0-9]{1,4}\)?([ .-][0-9]{2,8}){1,4}$",
        listed=r"^\+(1|33|34|44|49)\b",
        listed_harmless=r"^\+0",
        cues="call|fax|mobile|phone|tel|telefon",
        strict=True,
    ),
    PiiKind(
        "local_phone",
        hint="0-9",
        pattern=r"[(0-9](?<![0-9+][ .-]?.)(?<!\(.)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}"
        r"(?![ .-]?[0-9])",
        is_valid=lambda value: F.length(_extract_digits(value)).between(10, 11),
        usual_form=r"^(\([0-9]{3}\) |[0-9]{3}-)[0-9]{3}-[0-9]{4}$",
        listed=NEVER_MATCH_PATTERN,
        listed_harmless=r"^\(?8(00|77|88)\b",
        cues="call|fax|mobile|phone|tel|telefon",
    ),
    PiiKind(
        "ssn",
        hint="0-9",
        pattern="[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        is_valid=lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
        usual_form=NEVER_MATCH_PATTERN,
        listed=NEVER_MATCH_PATTERN,
        listed_harmless="^123-45-6789$",
        cues="social security|ssn",
    ),
    PiiKind(
        "iban",
        hint="0-9",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        is_valid=_is_iban,
        usual_form="^....( ....){3}",
        listed="^(AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        listed_harmless="^XX",
        cues="account|compte|cuenta|iban|konto",
    ),
    PiiKind(
        "secret",
        hint="0-9=:",
        pattern=r"(?<![\w+/-])(?:(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+(?![@.]\w)"
        r"""|(?<=(?i:password|passwd|pwd) ?[=:] ?["']?)[^\s"']{4,}+)""",
        is_valid=_looks_random,
        usual_form="^([0-9a-f]{32}|[0-9a-f]{40}|[A-Z]{4}[0-9A-Z]{16})$",
        listed=f"^({KEY_PREFIXES})",
        listed_harmless=r"(?i)changeme|example|your|xxxx|\*\*\*\*|^[0-9+-]+$|^/",
        cues="api_?key|auth|bearer|key|passwd|password|pwd|secret|token",
    ),
    PiiKind(
        "name",
        hint="",
        pattern=rf"[A-ZÀ-Þ](?<![\p{{L}}].)\p{{Ll}}++(?= [A-ZÀ-Þ])(?<!\b(?:{NAME_CUES}))"
        r"(?: [A-ZÀ-Þ]\p{Ll}++){1,2}",
        is_valid=lambda value: when(value.rlike(r"(?<!\S)(\S++) \1(?!\S)"), False),
        usual_form=rf"(^| )({GIVEN_NAMES}) ",
        listed=f" ({SURNAMES})$",
        listed_harmless=rf"\b({NON_PERSON_WORDS})\b",
        cues=NAME_CUES.replace("By|", ""),
    ),
)

LABELERS = ("validity", "form", "gazetteer", "context", "boundary")

# Coarse traits of a span, on which no labeler votes, and how many values each has.
TRAITS = {"length": 5, "digit_share": 5, "capitals": 2}


def find_candidate_spans(text: Column) -> Column:
    """The candidate spans of a text that is not null: per kind, leftmost and not overlapping.

    Each has `start` and `end` in code points, its `kind` as a position in `KINDS`, whether it is
    `certain`, the `votes` of the `LABELERS` (1, -1, or 0 to abstain) and its `TRAITS`.
    """

    def search(text: Column) -> Column:
        hinted = [kind for kind in PII_KINDS if kind.hint]
        found = concat(
            *(
                _prefilter_by_hint(text, kind.hint, _extract_spans(text, kind))
                for kind in hinted
            )
        )
        unhinted = (_extract_spans(text, kind) for kind in PII_KINDS if not kind.hint)
        any_hint = "".join(sorted({kind.hint for kind in hinted}))
        return concat(_prefilter_by_hint(text, any_hint, found), *unhinted)

    return let(text, search)


def _prefilter_by_hint(text: Column, hint: str, spans: Column) -> Column:
    return when(text.rlike(f"^[^{hint}]*+[{hint}]"), spans).otherwise(array())


def _extract_spans(text: Column, kind: PiiKind) -> Column:
    def locate(values: Column, gaps: Column) -> Column:
        # SQL tells no offsets of matches, so they are summed from the matches and the gaps.
        strides = transform(
            values, lambda value, n: F.length(gaps[n]) + F.length(value)
        )
        ends = F.slice(prefix_scan(strides, operator.add), 2, size(values))
        return transform(
            ends, lambda end, n: _build_span(kind, values[n], end, gaps[n], gaps[n + 1])
        )

    def describe(values: Column) -> Column:
        spans = let(split(text, kind.pattern), lambda gaps: locate(values, gaps))
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(kind.pattern), 0), describe)


def _build_span(
    kind: PiiKind, value: Column, end: Column, before: Column, after: Column
) -> Column:
    context = right(before, lit(CONTEXT_CHARACTERS))
    length = F.length(value)
    valid = kind.is_valid(value)

    def follows(cues: str) -> Column:
        return context.rlike(rf"(?i)(?<![a-z])({cues})\b(\W+\w+)?\W*$")

    def vote(personal: Column, harmless: Column) -> Column:
        return when(harmless, -1).when(personal, 1).otherwise(0)

    neighbours = concat(right(context, lit(1)), left(after, lit(1)))
    votes = {
        "validity": coalesce(2 * valid.cast("int") - 1, lit(0)),
        "form": value.rlike(kind.usual_form).cast("int"),
        "gazetteer": vote(value.rlike(kind.listed), value.rlike(kind.listed_harmless)),
        "context": vote(follows(kind.cues), follows(NON_PII_CUES)),
        "boundary": -neighbours.rlike(r"[\p{L}\p{N}]").cast("int"),
    }
    traits = {
        "length": least(length / 8, lit(4)),
        "digit_share": 4.0 * F.length(_extract_digits(value)) / length,
        "capitals": value.rlike("[A-Z]"),
    }
    return struct(
        (end - length).alias("start"),
        lit(PII_KINDS.index(kind)).alias("kind"),
        end.alias("end"),
        (valid if kind.strict else lit(False)).alias("certain"),
        array(*(votes[name] for name in LABELERS)).alias("votes"),
        array(*(traits[name].cast("int") for name in TRAITS)).alias("traits"),
    )
