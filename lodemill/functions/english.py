"""Dictionary-free English lemmatization using suffix rules and a short exception list."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common irregular English words, mapping each lemma to its inflected forms.
_IRREGULAR_FORMS = {
    "bad": "worse worst",
    "be": "am is are was were been being",
    "become": "became",
    "begin": "began begun",
    "bring": "brought",
    "build": "built",
    "buy": "bought",
    "child": "children",
    "choose": "chose chosen",
    "come": "came",
    "die": "died dying",
    "do": "does did done doing",
    "find": "found",
    "foot": "feet",
    "get": "got",
    "give": "gave given",
    "go": "goes went gone going",
    "good": "better best",
    "grow": "grew grown",
    "have": "has had",
    "hold": "held",
    "keep": "kept",
    "know": "knew known",
    "lead": "led",
    "lose": "lost",
    "make": "made",
    "man": "men",
    "mean": "meant",
    "meet": "met",
    "mouse": "mice",
    "pay": "paid",
    "run": "ran",
    "say": "said",
    "see": "saw seen",
    "sell": "sold",
    "send": "sent",
    "speak": "spoke spoken",
    "stand": "stood",
    "take": "took taken",
    "tell": "told",
    "think": "thought",
    "tooth": "teeth",
    "use": "used using",
    "wife": "wives",
    "win": "won",
    "woman": "women",
    "write": "wrote written",
}
# Common words that only look inflected.
_UNINFLECTED = "always anything during evening everything hundred morning news nothing perhaps series something species"

LEMMA_EXCEPTIONS = [
    *(
        (form, lemma)
        for lemma, forms in _IRREGULAR_FORMS.items()
        for form in forms.split()
    ),
    *((word, word) for word in _UNINFLECTED.split()),
]

# (whole-word pattern, replacement) pairs; the first match wins. Rules that produce "$1e" restore a silent e.
_SUFFIX_RULES = (
    (r"(.+[^aeiou])ie[sd]", "$1y"),
    (r"(.+(?:ss|sh|ch|x|zz))es", "$1"),
    (r"(..+[^siu])s", "$1"),
    (r"(.*[^aeiou][aeiou]([bdgmnprt]))\2(?:ed|ing)", "$1"),
    (
        r"(creat|.+(?:[^aeo]at|[^aeiourlw]l|[^z]z|[cvu]|[^nga]g|[^s]s|[^aeiou](?:[iu][rd]|ag)))(?:ed|ing)",
        "$1e",
    ),
    (r"([^aeiou]+[aeiou][^aeiouwxy])(?:ed|ing)", "$1e"),
    (r"(?=.*[aeiouy].*(?:ed|ing))(...+)(?:(?<!e)ed|ing)", "$1"),
)


def regular_base_form(form: Column) -> Column:
    """Lemmatize a lowercase word, or return null if no suffix rule matches. Rules use spelling and can be wrong."""
    lemmas = [
        F.when(
            form.rlike(rf"\A{pattern}\z"),
            F.regexp_replace(form, rf"\A{pattern}\z", repl),
        )
        for pattern, repl in _SUFFIX_RULES
    ]
    return F.when(form.rlike(r"\A[a-z]{2,40}(?:s|ed|ing)\z"), F.coalesce(*lemmas))
