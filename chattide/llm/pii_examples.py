"""Synthetic labelled sentences for training a PII detector on common formats without real labels.

Template placeholders: `#` is a digit, `@` a lowercase letter, `%` a hex digit, `^` a letter of
either case, `*` an alphanumeric character and `&` a literal at sign.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide.llm.pii_candidates import CUES, NON_PII_CUES

_ALPHABETS = {
    "#": string.digits,
    "@": string.ascii_lowercase,
    "%": string.digits + "abcdef",
    "^": string.ascii_letters,
    "*": string.ascii_letters + string.digits,
    "&": "@",
}
# PII in any context.
_ALWAYS_PII_TEMPLATES = {
    "email": (
        *("@@@@.@@@@@&@@@@@.com", "@@@##&@@@@.@@@.org", "@@@@@ [at] @@@@@@ [dot] com"),
        *("@@@.@@@@@@(at)@@@@@.de", "@@@@## (at) @@@@ dot net"),
    ),
    "ip": ("1##.##.#.1##", "2001:%%%%:%%%:%%%%:%:%%%%:%%%:%%%%", "fe80::%%%%:%%%:%%%%"),
    "phone": ("+1 (###) ###-####", "+## ## #### ####", "+###########"),
    "iban": (
        "DE" + "#" * 20,
        "FR## #### #### #### #### #### ###",
        "GB## BANK #### #### ##",
    ),
}
# PII unless preceded by a non-PII cue.
_LIKELY_PII_TEMPLATES = {
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "(0##) #######",
    ),
    "national_id": ("###-##-####",),
}
# PII only when preceded by a cue for the same kind.
_CUE_DEPENDENT_TEMPLATES = {
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": ("#" * 10, "0### #######", "### ### ####", "###-####"),
    "national_id": ("#" * 9, "### ## ####"),
    "secret": (
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "*" * 18 + "##",
        "@@_" + "*" * 35 + "#",
        "^" * 24,
    ),
}
# Never PII: dates, times, amounts, versions, item numbers and long words.
_NON_PII_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "0#/2#/19##",
        "19##-20##",
        "19## 19## 20## 20##",
        "1#:3#:0#",
    ),
    *(
        "20##-0#-1# 1#:3#",
        "#.###.###",
        "## ### ###",
        "#####.##",
        "#.########",
        "#.##.#",
    ),
    *("3##.#.4##.##", "1#.0.1####.###", "978-#-###-#####-#", "# # ## # ## # # ##"),
    *("@" * 20, "@" * 27, "@@@@@@-@@@@-@@@@@@@-@@@", "@@@/@@@@@@/@@@@@_@@@@@"),
)
_PREFIXES = (
    "",
    "The ",
    "It was ",
    "See also ",
    "Note our ",
    "Hier ist die ",
    "y el ",
    "1. ",
)
_SEPARATORS = (" ", " ", ": ", " is ", ' = "', "=", " number ", " no. ", "\n")
_SUFFIXES = (
    "",
    ".",
    ", thanks",
    " and so on",
    '" was set',
    "\nNext",
    " bis morgen",
    " 20 times",
)


def generate_synthetic_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate `count` sentences with one value each, as `text` and its PII `spans`, if any."""
    template_structs = [
        f"named_struct('kind', '{kind}', 'shape', '{template}', 'needs', {min_support})"
        for min_support, templates_by_kind in enumerate(
            (
                _ALWAYS_PII_TEMPLATES,
                _LIKELY_PII_TEMPLATES,
                _CUE_DEPENDENT_TEMPLATES,
                {"": _NON_PII_TEMPLATES},
            )
        )
        for kind, templates in templates_by_kind.items()
        for template in templates
    ]

    def pick_by_hash(options: Column, *salts: Column | str) -> Column:
        salt_cols = [F.lit(salt) for salt in salts]
        return F.get(options, F.pmod(F.hash("id", *salt_cols), F.size(options)))

    def fill_placeholder(char: Column, index: Column) -> Column:
        replacements = (
            F.when(
                char == placeholder, pick_by_hash(F.split(F.lit(alphabet), ""), index)
            )
            for placeholder, alphabet in _ALPHABETS.items()
        )
        return F.coalesce(*replacements, char)

    cue_map = F.create_map(
        *(F.lit(part) for kind in CUES for part in (kind, list(CUES[kind])))
    )
    kind_cues = F.coalesce(
        F.try_element_at(cue_map, "kind"), F.flatten(F.map_values(cue_map))
    )
    # `support` is the contextual evidence for PII: 0 = non-PII cue, 1 = no cue, 2 = matching cue.
    cue_by_support = F.array(
        pick_by_hash(F.lit(list(NON_PII_CUES)), "cue"),
        F.lit(None),
        pick_by_hash(kind_cues, "cue"),
    )
    cue_phrase = F.concat(
        cue_by_support[F.col("support")],
        pick_by_hash(F.lit(list(_SEPARATORS)), "joint"),
    )
    prefix = F.concat_ws(
        "", pick_by_hash(F.lit(list(_PREFIXES)), "opening"), cue_phrase
    )
    start = F.length("lead")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("stop")
    )
    return (
        spark.range(count, numPartitions=1)
        .select(
            "id",
            F.inline(
                F.array(
                    pick_by_hash(
                        F.expr(f"array({', '.join(template_structs)})"), "shape"
                    )
                )
            ),
        )
        .withColumn("support", pick_by_hash(F.lit([0, 1, 2]), "support"))
        .withColumn("lead", prefix)
        .withColumn(
            "value",
            F.array_join(F.transform(F.split("shape", ""), fill_placeholder), ""),
        )
        .select(
            F.concat(
                "lead", "value", pick_by_hash(F.lit(list(_SUFFIXES)), "ending")
            ).alias("text"),
            F.filter(F.array(span), lambda _: F.col("support") >= F.col("needs")).alias(
                "spans"
            ),
        )
    )
