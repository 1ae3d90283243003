"""Synthetic training examples for the PII tagger, for use with unlabeled corpora.

Generated entities and hard negatives (non-PII that resembles them) are inserted into snippets sampled from the corpus.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from typing import NamedTuple

from tillcast.llm.span_features import CUES, WORD_CLASSES

# Templates per entity kind, with hard negatives under None. « and » delimit the entity, # is a random digit,
# and <...> is a slot filled by `_generate_slot_value`.
_TEMPLATES = {
    "email": """
        «<word>.##@<word>#.<word>.<domain>» | «<word>@<word>.<domain>» | «<word> at <word> dot <domain>»
        | «<word>.<word> at <word> dot <domain>» | «<word> dot <word> at <word> dot <domain>»
        | «<word> @ <word>.<domain>» | «<word> [at] <word> [dot] <domain>»
        | «<word>.<word> [at] <word> [dot] <domain>» | «<word>[at]<word>.<domain>»
        | «<word> (at) <word> (dot) <domain>» | «<word>(at)<word>.<domain>»
    """,
    "ip": """
        «<byte>.<byte>.<byte>.<byte>» | «<byte>.<byte>.<byte>.<byte>»:#### | «<hex>:<hex>::<hex>:<hex>»
        | «<hex>:<hex>:<hex>:<hex>:<hex>:<hex>:<hex>:<hex>»
    """,
    "card": """
        «################» | «#### #### #### ####» | «####-####-####-####» | «####.####.####.####»
        | «#### ###### #####»
    """,
    "phone": """
        «+# (###) ###-####» | «+## ## #### ####» | «+#-###-###-####» | «(###) ###-####» | «###-###-####»
        | «###.###.####» | «#-###-###-####» | <phone> «(###) ###-####» | <phone>: «###-###-####»
        | <phone> «### ### ####» | <phone>: «##########» | <phone> «## ## ## ## ##» | <phone> <word> «###-####»
        | <phone>: «#### #######»
    """,
    "name": """
        «<given> <Word>» | «<given> <Word>» | «<given> <initial>. <Word>» | «<given> <given> <Word>»
        | <title>. «<Word>» | <title> «<Word>» | <title>. «<given> <Word>» | <title>. «<Word> <Word>»
        | <name> «<Word> <Word>» | <name>: «<Word> <Word>» | <name> <word> «<Word> <Word>»
        | <name> <word> «<given> <Word>» | <name> «<given> <Word>»
    """,
    "address": """
        «<byte> <Word> <street>» | «#### <Word> <street>» | «<byte> <Word> <Word> <street>»
        | «<byte> <Word> <street>, <Word>, <initial><initial> #####» | «#### <Word> <street>, <Word> #####»
    """,
    "id": """
        «###-##-####» | <id>: «###-##-####» | <id> «#########» | <id> <word> «<initial>########» | <id> «### ## ####»
    """,
    "birthdate": """
        <birthdate> <word> «##/##/####» | <birthdate>: «####-##-##» | <birthdate> «##.##.####»
        | <birthdate> <word> «<month> <day>, ####» | <birthdate> <word> «<day> <month> ####»
    """,
    "iban": """
        «<initial><initial>## #### #### #### #### ##» | «<initial><initial>## #### #### #### #### ####»
        | «<initial><initial>## <WORD> #### #### #### ##» | «<initial><initial>####################»
    """,
    None: """
        # | ## | ### | #### | ##### | ###### | ######## | ########## | ############# | #.# | #.##.# | ##.## | $###.##
        | ##% | #,### | #,###,### | ###,###,### | ####-#### | ##-## | ### ### | #### #### | ## ## ## | ##:##
        | ##:##:## | (####) | [##] | ####-##-## | ##/##/#### | ##.##.#### | <month> <day>, #### | <day> <month> ####
        | #.#.####.### | ####.###.###.### | <other> #.#.#.# | <other> ######### | <other> ###-#-##-######-#
        | <other> #. | <other> <word> ###-#### | <hex><hex><hex><hex><hex><hex><hex><hex><hex><hex>
        | <word> = "<hex><hex><hex><hex><hex><hex><hex><hex>" | <WORD>## | <WORD> <WORD>-<WORD> #.#
        | <WORD>#<WORD>###<WORD>#####<WORD>##########<WORD>######### | <Word> <Word> | <Word> <Word>
        | <Word> <Word> <Word> | <WORD> <Word> <Word> <Word>, | <Word> <Word>, <Word> #.# | #### <Word> <Word>
        | ## <Word> | <Word>. <Word> | <street> <Word> | <street>. <Word> | <Word> <street> | <given>
        | <name> <word> <Word> | <phone> <word> ## | <birthdate> <word> #### | <word> at <word> | <word> dot <word>
        | <word> at <word> <word> | @<word> | www.<word>.<domain> | https://<word>.<domain>/<word>/### | # @ $#.##
    """,
}
TAGGED_KINDS = tuple(kind for kind in _TEMPLATES if kind)

# Fallback text for corpora with no usable prose.
_DEFAULT_PROSE = "The report was sent on, and it is now with the rest of them. Nobody knows more about this matter."
_NON_PROSE_PATTERN = re.compile(r"[\d@«»]|\S{25}")
_CONTEXT_WORDS = 4


class Example(NamedTuple):
    """A line of text labeled with the (kind, start, end) of each entity in it."""

    text: str
    entities: list[tuple[str, int, int]]


def _generate_slot_value(slot: str, words: Sequence[str], rng: random.Random) -> str:
    if slot in WORD_CLASSES or slot in CUES:
        return rng.choice(WORD_CLASSES.get(slot) or CUES[slot])
    match slot:
        case "word" | "Word" | "WORD":
            return {"word": str.lower, "Word": str.capitalize, "WORD": str.upper}[slot](
                rng.choice(words)
            )
        case "initial":
            return chr(ord("A") + rng.randrange(26))
        case "domain":
            return rng.choice(["com", "org", "net", "edu"])
        case "hex":
            return f"{rng.getrandbits(16):x}"
    return str(rng.randrange({"#": 10, "day": 31, "byte": 256}[slot]))


def generate_synthetic_examples(
    texts: Sequence[str], num_examples: int, seed: int = 0
) -> list[Example]:
    """Generate examples, about half containing an entity. Context is sampled from words in `texts` with no digit or @."""
    rng = random.Random(seed)
    corpus_words = [
        word
        for text in (*texts, _DEFAULT_PROSE)
        for word in text.split()
        if not _NON_PROSE_PATTERN.search(word)
    ]
    slot_words = [word for word in corpus_words if word.isalpha() and len(word) > 1]
    templates = {
        kind: [template.strip() for template in spec.split("|")]
        for kind, spec in _TEMPLATES.items()
    }

    def sample_context() -> str:
        start = rng.randrange(len(corpus_words))
        return " ".join(corpus_words[start : start + rng.randint(0, _CONTEXT_WORDS)])

    examples = []
    for _ in range(num_examples):
        kind = rng.choice(TAGGED_KINDS) if rng.random() < 0.5 else None
        rendered = re.sub(
            r"#|<\w+>",
            lambda slot: _generate_slot_value(slot[0].strip("<>"), slot_words, rng),
            rng.choice(templates[kind]),
        )
        line = f"{sample_context()} {rendered}{rng.choice(['', '', '.', ','])} {sample_context()}"
        entities = [(kind, line.index("«"), line.index("»") - 1)] if kind else []
        examples.append(Example(line.replace("«", "").replace("»", ""), entities))
    return examples
