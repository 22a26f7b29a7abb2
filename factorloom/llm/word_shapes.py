"""Word shape features for the PII tagger."""

import ipaddress
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.crf import Sequences
from factorloom.llm.pii_patterns import is_card_number
from factorloom.llm.words import TokenizedTexts

# Leading and trailing punctuation to strip from a word.
EDGE_PUNCTUATION = "\"'`.,;:!?()[]{}<>*#$%&|“”‘’«»"

# Context keywords that indicate the entity type of adjacent words.
CUE_WORDS = {
    "secret": "token secret password passwd apikey api_key access_token secret_key bearer",
    "phone": "phone tel telephone mobile fax call telefon téléphone teléfono",
    "card": "card visa mastercard karte carte tarjeta",
    "account": "iban account konto compte cuenta",
    "ssn": "ssn",
    "title": "mr mrs ms dr prof herr frau mme sra",
    "label": "order invoice ref isbn version commit checksum serial tracking",
    "at": "at",
    "dot": "dot",
}
_CUE_BY_WORD = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}

_SHAPE_PATTERNS = {
    "address": r"[^@]+@[^@.]+\.[^@]+",
    "hex": r"[0-9a-fA-F]{16,}",
    "key": r"(?:AKIA|AIza|gh[pos]_|sk[-_]|xox[bp]-)[\w-]{16,}",
}


def extract_shape_features(words: TokenizedTexts) -> Sequences:
    """Convert each text to a sequence of word features.

    Alphabetic words other than cue words are distinguished only by case and trailing punctuation,
    so they are replaced with placeholders before feature extraction.
    """
    vocabulary = words.vocabulary
    cores = pc.utf8_trim(vocabulary, EDGE_PUNCTUATION)
    is_cue = pc.is_in(pc.utf8_lower(cores), pa.array(list(_CUE_BY_WORD)))
    case = pc.if_else(
        pc.utf8_is_title(cores), "Xx", pc.if_else(pc.utf8_is_upper(cores), "X", "x")
    )
    suffix = pc.if_else(
        pc.utf8_is_alpha(pc.utf8_slice_codeunits(vocabulary, -1)), "", "."
    )
    placeholders = pc.binary_join_element_wise(case, suffix, "")
    is_plain_word = pc.and_not(pc.utf8_is_alpha(cores), is_cue)
    encoded = pc.if_else(is_plain_word, placeholders, vocabulary).dictionary_encode()
    profile_to_id: dict[tuple[str, ...], int] = {}
    profiles = map(describe, encoded.dictionary.to_pylist())
    profile_ids = np.array(
        [profile_to_id.setdefault(p, len(profile_to_id)) for p in profiles], np.int64
    )
    return Sequences(
        list(profile_to_id),
        profile_ids[encoded.indices.to_numpy()][words.ids],
        words.bounds,
    )


def describe(word: str) -> tuple[str, ...]:
    """Return a word's features. In the shape, ``x`` and ``X`` are letter runs and ``9`` a digit."""
    core = word.strip(EDGE_PUNCTUATION)
    classes = "".join(map(_character_class, core))
    shape = re.sub("x+", "x", re.sub("X+", "X", classes))
    features = ["word", f"classes={''.join(sorted(set(classes)))}"]
    features += [f"shape={shape}" if len(shape) <= 20 else "shapeless"]
    features += [
        name for name, pattern in _SHAPE_PATTERNS.items() if re.fullmatch(pattern, core)
    ]
    if not core.isalpha():
        features += [f"length={min(len(core).bit_length(), 7)}"]
    if word[0] in EDGE_PUNCTUATION:
        features += [f"opens={word[0]}"]
    if word[-1] in EDGE_PUNCTUATION:
        features += [f"closes={word[-1]}"]
    name, separator, _ = core.lower().partition("=")
    if name in _CUE_BY_WORD:
        features += [f"{'assigns' if separator else 'cue'}={_CUE_BY_WORD[name]}"]
    validators = {"luhn": is_card_number, "ip": _is_ip_address, "iban": _is_iban}
    return (
        *features,
        *(name for name, is_valid in validators.items() if is_valid(core)),
    )


def iban_remainder(account: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if its check digits are valid."""
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def _character_class(character: str) -> str:
    if character.isalpha():
        return "X" if character.isupper() else "x"
    return "9" if character.isdigit() else character


def _is_iban(core: str) -> bool:
    return (
        bool(re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", core))
        and iban_remainder(core) == 1
    )


def _is_ip_address(core: str) -> bool:
    if core.count(".") != 3 and core.count(":") < 2:
        return False
    try:
        ipaddress.ip_address(core)
    except ValueError:
        return False
    return True
