"""Replace personal data (PII) with keyed, format-preserving surrogates, using only DataFrame operations.

Mentions are normalized to entities, for example by lower-casing an address or stripping a number's punctuation. Each
entity gets a candidate surrogate from a keyed hash. A candidate is regenerated if it collides with a real entity in the
corpus, another entity's surrogate, or a capitalised word in a text with names. The surrogate is then formatted to match
each mention. Distinct entities therefore stay distinct, and mentions of one entity stay consistent across documents.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    exists,
    format_string,
    initcap,
    length,
    lit,
    lower,
    nvl2,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tripstats.llm import personal_data
from tripstats.llm.frames import (
    join_per_document,
    restore_input_columns,
    alias_input_columns,
)
from tripstats.operators.columns import with_column_evaluated_once
from tripstats.operators.joins import join_lookup
from tripstats.operators.keys import first_per_key
from tripstats.storage.workspace import Scratch, materialize

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_ENTITY_KEY = ["kind", "gender", "entity"]
_NAME_KINDS = ("given_name", "family_name")
_NUMERIC_KINDS = ("phone", "card", "national_id", "bank_account")
_HEX_KINDS = ("ipv6", "mac_address")
_CASE_INSENSITIVE_KINDS = ("email", *_NAME_KINDS, *_HEX_KINDS)
# After this many collisions a format's value space is considered saturated, and the surrogate grows by one character.
_ATTEMPTS_PER_LENGTH = 6
# Attempts to pick a known given name. If they all collide with real names, a synthetic name is generated instead.
_KNOWN_NAME_ATTEMPTS = 3
# The last letter of a synthetic given name, by script and gender.
_GIVEN_NAME_ENDINGS = {
    ("Latin", "female"): "a",
    ("Latin", "male"): "o",
    ("Cyrillic", "female"): "а",
    ("Cyrillic", "male"): "н",
    ("Greek", "female"): "α",
    ("Greek", "male"): "ς",
}


def _char_range(first: str, count: int) -> str:
    return "".join(chr(ord(first) + offset) for offset in range(count))


# A character is replaced from the alphabet of the first pattern that matches its lower-case form.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    r"[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"[аеёиоуыэюя]": "аеиоу",
    r"[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": _char_range("ب", 19),
    r"\p{IsHebrew}": _char_range("א", 27),
    r"\p{IsDevanagari}": _char_range("क", 37),
    r"\p{IsHiragana}": _char_range("か", 60),
    r"\p{IsKatakana}": _char_range("カ", 60),
    r"\p{IsHangul}": _char_range("가", 200),
    r"\p{IsHan}": _char_range("一", 200),
    r"\p{L}": "bcdfghjklmnprstvwz",
}


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace the PII in each row's ``text``, adding the replacement count ``n_replaced`` and the ``kinds`` replaced.

    * E-mail addresses keep their punctuation, scripts and top-level domain. IP and MAC addresses keep their part widths.
    * Phone, card, bank account and national id numbers keep their format. Phones and accounts keep their country, and
      cards and accounts get valid check digits. Any card-length number is treated as a card, since it may be mistyped,
      unless it fails the Luhn check and is labelled by a word such as "order".
    * Street addresses get a new number and name, and keep their last word, such as "Road".
    * Access keys keep their issuer prefix. Passwords and tokens keep their length and character classes.
    * A given name is replaced by one of the same script and gender, preferably an unused known name. Family names,
      including a single word after a title, keep their script, vowel pattern and any gendered ending. Both are replaced
      wherever they occur in the document. Initials and particles are unchanged.

    Anyone with the ``key`` can test guesses at the original values, and it appears in query plans, so protect both.
    Surrogates are deterministic for a given key, except for the few that collide with another value in the corpus.

    Null texts and texts without PII are unchanged. Null ids, duplicate ids and duplicate rows need no special handling:
    identical texts get identical replacements. Texts are never truncated, and search time grows with the text length
    times its number of distinct name words.
    """
    df = alias_input_columns(
        docs, doc_id="doc_id", text_hash=xxhash64("text"), text="text"
    )
    with Scratch() as scratch:
        mentions = materialize(_extract_mentions(df.select(*_DOCUMENT_KEY, "text")))
        surrogates = _assign_surrogates(mentions.select(*_ENTITY_KEY).distinct(), key)
        replaced = join_lookup(
            mentions.dropna(subset="place"),
            surrogates,
            _ENTITY_KEY,
            spread_by=[*_DOCUMENT_KEY, "place"],
        )
        replacement = struct(
            "place", "kind", _match_mention_format().alias("surrogate")
        )
        changes = replaced.groupBy(*_DOCUMENT_KEY).agg(
            sort_array(collect_set(replacement)).alias("changes"),
            sort_array(
                collect_set(when(col("kind").isin(*_NAME_KINDS), col("mention"))), False
            ).alias("names"),
        )
        changes = scratch.keep(changes)
    df = join_per_document(df, changes, _DOCUMENT_KEY, "left")
    segments = split("text", personal_data.mention_pattern(col("names")))
    rewritten = array_join(
        zip_with(
            segments,
            "changes.surrogate",
            lambda segment, surrogate: concat_ws("", segment, surrogate),
        ),
        "",
    )
    kinds = coalesce(array_compact("changes.kind"), array())
    return restore_input_columns(
        df,
        docs,
        text=when(col("changes").isNull(), col("text")).otherwise(rewritten),
        n_replaced=size(kinds).cast("long"),
        kinds=sort_array(array_distinct(kinds)),
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per mention, with its index in the text (``place``), ``kind``, ``gender`` and ``entity``.

    Rows with a null kind are not replaced, but their values are excluded as surrogates. These are labelled numbers and,
    with a null ``place``, the capitalised words of texts that contain names.
    """
    text, person_names, name_words, mention, kind = map(
        col, ("text", "named", "names", "mention", "kind")
    )
    texts = with_column_evaluated_once(
        texts, "named", personal_data.extract_person_names(text)
    )
    texts = with_column_evaluated_once(
        texts, "names", personal_data.extract_name_words(person_names)
    )
    texts = with_column_evaluated_once(
        texts,
        "found",
        regexp_extract_all(text, personal_data.mention_pattern(name_words), 0),
    )
    has_card_match = exists(
        "found", lambda match: match.rlike(personal_data.PII_PATTERNS["card"])
    )
    texts = texts.filter(size("found") > 0)
    texts = with_column_evaluated_once(
        texts,
        "labelled",
        when(has_card_match, personal_data.extract_labelled_numbers(text)),
    )
    capitalised_words = when(
        size(name_words) > 0, personal_data.extract_capitalised_words(text)
    ).otherwise(array())
    texts = with_column_evaluated_once(
        texts.withColumn("count", size("found")),
        "words",
        concat("found", capitalised_words),
    )
    exploded_words = posexplode("words").alias("place", "mention")
    mentions = texts.select(
        *_DOCUMENT_KEY, person_names, name_words, "labelled", "count", exploded_words
    )

    is_match = col("place") < col("count")
    alphanumeric = regexp_replace(mention, r"\P{Alnum}", "")
    is_name = is_match & array_contains(name_words, mention)
    mentions = with_column_evaluated_once(
        mentions,
        "gender",
        when(is_name, personal_data.given_name_gender(mention, person_names)),
    )
    passes_luhn = alphanumeric.endswith(
        _luhn_digit(regexp_replace(alphanumeric, ".$", ""))
    )
    mention_kind = (
        when(is_name, nvl2("gender", *map(lit, _NAME_KINDS)))
        .when(array_contains("labelled", mention), when(passes_luhn, "card"))
        .when(is_match, personal_data.classify_mention(mention))
    )
    entity = (
        when(
            (kind == "phone") & ~mention.startswith("+"), concat(lit("1"), alphanumeric)
        )
        .when(kind.isin(*_NUMERIC_KINDS), alphanumeric)
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS) | kind.isNull(), lower(mention))
        .otherwise(mention)
    )
    derived_cols = {
        "place": when(is_match, col("place")),
        "gender": coalesce("gender", lit("")),
        "entity": entity,
    }
    mentions = with_column_evaluated_once(mentions, "kind", mention_kind).withColumns(
        derived_cols
    )
    return mentions.select(*_DOCUMENT_KEY, "place", "mention", *_ENTITY_KEY)


def _assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each entity with a kind a unique ``surrogate`` that is no real entity. Ties go to the lowest entity key."""
    entities = materialize(entities)
    pending = entities.dropna()
    reserved = entities.select(col("entity").alias("surrogate"))
    assigned = []
    num_pending = pending.count()
    is_known_given_name = col("surrogate").isin(
        [name.lower() for name in personal_data.ALL_GIVEN_NAMES]
    )
    while num_pending or not assigned:
        if assigned:
            pending = materialize(pending.join(assigned[-1], _ENTITY_KEY, "left_anti"))
        candidates = _with_candidate_surrogate(
            pending, key, attempt=len(assigned)
        ).filter((col("kind") == "given_name") | ~is_known_given_name)
        assigned.append(
            materialize(
                first_per_key(
                    candidates.join(reserved, "surrogate", "left_anti"),
                    ["surrogate"],
                    _ENTITY_KEY,
                )
            )
        )
        reserved = reserved.union(assigned[-1].select("surrogate"))
        num_pending = num_pending - assigned[-1].count()
    return reduce(DataFrame.union, assigned)


def _with_candidate_surrogate(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    kind = col("kind")
    entity = col("entity")
    seed = col("seed")
    extra_chars = attempt // _ATTEMPTS_PER_LENGTH
    # Each pattern splits an entity into a preserved prefix, a body to replace, and a preserved suffix.
    pattern = (
        when(kind == "email", r"^()(.*)(\.[^.]*)$")
        .when(kind == "phone", r"^([17]|\d\d)(.*)()$")
        .when(kind == "card", r"^(\d)(.*)()\d$")
        .when(kind == "bank_account", r"^(..)\d\d(.*)()$")
        .when(kind == "street_address", r"^()(.*)( \S+)$")
        .when(kind == "key", rf"^({personal_data.KEY_PREFIX})(.*)()$")
        .when(kind == "given_name", r"^()(.+).()$")
        .when(
            kind == "family_name",
            rf"^()(..+?)({'|'.join(personal_data.GENDERED_ENDINGS.split())}|)$",
        )
        .otherwise(r"^()(.*)()$")
    )
    prefix, body, suffix = (
        regexp_extract_all(entity, pattern, group)[0] for group in (1, 2, 3)
    )
    inner_hash = sha2(concat_ws("\n", lit(key), lit(str(attempt)), kind, entity), 256)
    seeded = with_column_evaluated_once(
        entities, "seed", sha2(concat(lit(key), inner_hash), 256)
    )
    is_hex_secret = (kind == "secret") & entity.rlike(r"^(?=.*[a-f])[0-9a-f]+$")
    seeded = with_column_evaluated_once(
        seeded, "hex", kind.isin(*_HEX_KINDS) | is_hex_secret
    )
    body = _scramble_text(
        concat(body, repeat(right(body, lit(1)), extra_chars)), seed, col("hex")
    )
    candidates = with_column_evaluated_once(
        seeded, "drawn", concat(prefix, body, suffix)
    )
    surrogate = (
        when(kind == "ipv4", _surrogate_ip_address(entity, seed, extra_chars))
        .when(kind == "card", concat("drawn", _luhn_digit(col("drawn"))))
        .when(
            kind == "bank_account",
            _build_iban(substring("drawn", 1, 2), substr("drawn", lit(3))),
        )
        .when(kind == "street_address", regexp_replace("drawn", "^0", "1"))
        .when(
            kind == "given_name",
            _surrogate_given_name(
                col("drawn"), seed, known=attempt < _KNOWN_NAME_ATTEMPTS
            ),
        )
        .otherwise(col("drawn"))
    )
    return with_column_evaluated_once(candidates, "surrogate", surrogate).select(
        *_ENTITY_KEY, "surrogate"
    )


def _random_index(seed: Column, position: Column, num_choices: Column | int) -> Column:
    return pmod(xxhash64(seed, position), lit(num_choices)).cast("int")


def _match_case(model: Column, character: Column) -> Column:
    return when(model != lower(model), upper(character)).otherwise(character)


def _scramble_text(text: Column, seed: Column, is_hex: Column) -> Column:
    def replace_character(character: Column, position: Column) -> Column:
        def sample_from(alphabet: str) -> Column:
            return substring(
                lit(alphabet), _random_index(seed, position, len(alphabet)) + 1, 1
            )

        replacement = when(is_hex & (character != ":"), sample_from("0123456789abcdef"))
        for pattern, alphabet in _ALPHABETS.items():
            replacement = replacement.when(
                lower(character).rlike(pattern), sample_from(alphabet)
            )
        return replacement.otherwise(character)

    characters = split(text, "")
    return array_join(
        zip_with(characters, transform(characters, replace_character), _match_case), ""
    )


def _surrogate_ip_address(address: Column, seed: Column, fallback_level: int) -> Column:
    """Generate an IPv4 address with the same octet widths, falling back to any widths and finally to IPv6."""
    if fallback_level > 1:
        return concat_ws(
            ":",
            lit("2001:db8"),
            *(substring(seed, 4 * group + 1, 4) for group in range(6)),
        )

    def replace_octet(octet: Column, position: Column) -> Column:
        width = length(octet) if fallback_level == 0 else lit(0)
        min_value = lit([1, 1, 10, 100])[width]
        max_value = lit([223, 9, 99, 223])[width]
        return (
            min_value + _random_index(seed, position, max_value - min_value + 1)
        ).cast("string")

    return array_join(transform(split(address, r"\."), replace_octet), ".")


def _luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (2 - position % 2)
        return when(value > 9, value - 9).otherwise(value)

    total = aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return pmod(-total, lit(10)).cast("string")


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN from a country code and account number, computing its two check digits (ISO 13616)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, format_string("%02d", 98 - remainder), account)


def _surrogate_given_name(stem: Column, seed: Column, known: bool) -> Column:
    """Pick a known name of the entity's script and gender if ``known``, otherwise add a matching ending to ``stem``."""
    entity, candidates = col("entity"), []
    for (script, gender), names in personal_data.GIVEN_NAMES.items():
        names = names.lower().split()
        known_name = split_part(
            lit(" ".join(names)), lit(" "), _random_index(seed, lit(0), len(names)) + 1
        )
        synthetic_name = concat(stem, lit(_GIVEN_NAME_ENDINGS[script, gender]))
        is_match = entity.rlike(rf"^\p{{Is{script}}}") & (col("gender") == gender)
        candidates.append(when(is_match, known_name if known else synthetic_name))
    return coalesce(*candidates, concat(stem, right(entity, lit(1))))


def _match_mention_format() -> Column:
    kind = col("kind")
    mention = col("mention")
    surrogate = col("surrogate")
    # A normalized phone number includes a country code even when the mention omits it.
    omitted_length = length("entity") - regexp_count(mention, lit(r"\p{Alnum}"))
    digits = split(substr(surrogate, omitted_length + 1), "")
    formatted = zip_with(
        split(mention, r"\p{Alnum}"),
        digits,
        lambda separator, digit: concat_ws("", separator, digit),
    )
    case_matched = zip_with(split(mention, ""), split(surrogate, ""), _match_case)
    return (
        when(kind.isNull(), mention)
        .when(kind.isin(*_NAME_KINDS) & (mention == upper(mention)), upper(surrogate))
        .when(kind == "given_name", initcap(surrogate))
        .when(kind.isin(*_NUMERIC_KINDS), array_join(formatted, ""))
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), array_join(case_matched, ""))
        .otherwise(surrogate)
    )
