"""Java regular expressions and short word lists for detecting personally identifiable information (PII) in text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    transform,
    upper,
    when,
)

# Common given names, by script and gender, and common family names.
GIVEN_NAMES = {
    ("Latin", "female"): """
        Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane
        Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María Marie Mary Monika Olivia Patricia Priya Sarah
        Sophie Susan Ursula""",
    ("Latin", "male"): """
        Ahmed Andrew Antonio Bob Carlos Charles Daniel David François George Hans Jacques James Javier John José Joseph
        Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Paul Pedro Peter Pierre Rahul Richard Robert Stefan
        Thomas William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
_FAMILY_NAMES = """
    Adams Ali Allen Anderson Baker Becker Bernard Brown Campbell Carter Chen Clark Davis Dubois Durand Evans Fernandez
    Fernández Fischer Garcia García Gonzalez González Harris Hernandez Hernández Hoffmann Jackson Johnson Jones Khan Kim
    Kumar Lee Lewis Li Liu Lopez López Martin Martinez Martínez Meyer Miller Mitchell Moore Moreau Müller Nelson Nguyen
    Patel Perez Pérez Roberts Robinson Rodriguez Rodríguez Rossi Sanchez Sánchez Santos Sato Schmidt Schneider Silva
    Singh Smith Suzuki Taylor Thompson Wagner Walker Wang Weber Williams Wilson Wright Yang Zhang"""

# Titles that precede a name, keyed by the gender they imply.
_TITLES = {
    "female": "Dra Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta Госпожа",
    "male": "Herr Monsieur Mr Señor Sir Sr Господин",
    None: "Doctor Dr Prof Professor",
}
# Gendered suffixes of family names, and typical final letters of female given names.
GENDERED_ENDINGS = "ова ева ина ская ов ев ин ский ová ska ski cka cki ος ης ας ου a o"
_FEMALE_FINAL_LETTERS = "aeаяαηή"
# Context cues before and after a name, and non-identifying particles within a name.
_CUES_BEFORE = (
    "dear",
    "hello",
    "hi",
    "name:",
    "name is",
    "signed by",
    "written by",
    "author:",
    "regards,",
    "sincerely,",
)
_CUES_AFTER = ("said", "says", "wrote", "told", "was born", "aged", "Jr", "Sr")
_PARTICLES = "al bin da de del della den der di dos la le van von"
# Capitalised words excluded from names: sentence starters and labels such as "Chapter".
_NAME_STOPWORDS = """
    An And Appendix As At But By Chapter Dear Figure For From He Hello Her Hi His If In It My On Our Part Plan Section
    She Table That The Their Then They This To Type Vitamin War We When With You"""

# Provider-specific access key prefixes, and names of settings that hold secrets.
KEY_PREFIX = (
    r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|sk-proj-|sk-|sk_live_|xox[abp]-)"
)
_SECRET_SETTING = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|private|secret)[_-]?key)"
)
# Labels indicating that the long number after them is not a card number.
_NUMBER_LABELS = (
    "barcode id invoice isbn order reference serial ticket tracking transaction"
)

# IBAN length by country, and street name suffixes.
_IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "SE": 24,
}
_STREET_TYPES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


_IBAN = "|".join(
    rf"{country}\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for country, length in _IBAN_LENGTHS.items()
)
# Compressed IPv6 addresses must have a global, private or link-local prefix, because "::" also appears in source code.
_SHORT_IPV6 = r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)(?::\p{XDigit}{1,4}+){0,5}:(?::\p{XDigit}{1,4}+){1,6}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}_])"
_CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}]*+(?:-\p{Lu}[\p{L}\p{M}]++)?"

# PII types recognisable by format alone, in matching order.
PII_PATTERNS = {
    "email": r"(?<![.%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
    "ipv4": rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": r"(?:\p{XDigit}{1,4}+:){7}\p{XDigit}{1,4}|" + _SHORT_IPV6,
    "mac_address": r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}",
    "bank_account": rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})",
    "card": r"(?=\d)(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5})",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:\)?[ -]?\(?\d){7,13}(?!\.\d)"
        r"|(?=[2-9])(?<!\d )[2-9]\d\d [2-9]\d\d \d{4}(?! \d)"
    ),
    "street_address": rf"\d{{1,5}}+[A-Za-z]? (?:{_CAPITALISED} ){{1,3}}{_any_of(_STREET_TYPES)}",
    "key": rf"{KEY_PREFIX}(?=\p{{Alnum}}{{16}}|[\w-]{{0,64}}\d)[\w-]{{16,}}+",
}
# Treat a bare word after a setting name or "Bearer" as prose, unless it contains a digit or is too long to be a word.
_NON_PROSE_LOOKAHEAD = r"(?=\S{0,64}\d|\S{24})"
_SECRET_VALUE = (
    rf"""(?:(?<=[=:"'] ?)(?<={_SECRET_SETTING}["']? ?[=:] ?["']?)(?:(?<=[="'])|{_NON_PROSE_LOOKAHEAD})"""
    rf"|(?<=[Bb]earer ){_NON_PROSE_LOOKAHEAD})[\w+/~!@#$%^*.-]{{5,}}\p{{Alnum}}"
)

_TITLE = rf"{_any_of(' '.join(_TITLES.values()))}\.? "
_NOT_STOPWORD_OR_TITLE = rf"(?!(?i:{_any_of(_NAME_STOPWORDS)}){_WORD_END}|{_TITLE})"
_NAME = rf"(?=\p{{Lu}}){_NOT_STOPWORD_OR_TITLE}{_CAPITALISED}"
_SHOUTED = rf"{_NOT_STOPWORD_OR_TITLE}\p{{Lu}}{{3,}}+{_WORD_END}"
_NAME_SEPARATOR = rf" (?:\p{{Lu}}\. ){{0,2}}(?:{_any_of(_PARTICLES)} ){{0,2}}"
_FULL_NAME = rf"{_NAME}(?:{_NAME_SEPARATOR}{_NAME}){{1,2}}"
_AFTER_TITLE = (
    rf"(?:\p{{Lu}}\. ){{0,2}}(?:{_any_of(_PARTICLES)} ){{0,2}}"
    rf"(?:{_FULL_NAME}|{_NAME}|{_SHOUTED}(?: {_SHOUTED}){{0,2}}|\p{{Lo}}[\p{{Lo}}\p{{M}}]{{1,11}}+{_WORD_END})"
)
_NAME_INDICATORS = (
    rf"(?={_any_of(' '.join(ALL_GIVEN_NAMES))} )",
    rf"(?=(?:{_NAME}{_NAME_SEPARATOR}){{1,2}}{_any_of(_FAMILY_NAMES)}{_WORD_END})",
    rf"(?={_NAME} \p{{Lu}}\. )",
    rf"(?<=\b(?i:{'|'.join(_CUES_BEFORE)})\s)",
    rf"(?={_FULL_NAME},? (?:{'|'.join(_CUES_AFTER)}){_WORD_END})",
)
_PERSON = (
    rf"(?=\p{{Lu}}){_WORD_START}(?:(?:{_TITLE}){{1,3}}+{_AFTER_TITLE}"
    rf"|(?={_CAPITALISED}{_NAME_SEPARATOR}\p{{Lu}})(?:{'|'.join(_NAME_INDICATORS)}){_FULL_NAME})"
)


def extract_person_names(text: Column) -> Column:
    """Extract the distinct person names in a text, including any leading titles.

    A name either follows a title, or consists of several capitalised words with supporting evidence: a known given or
    family name, a middle initial, or a context cue such as "Dear" or "said".
    """
    return array_distinct(regexp_extract_all(text, lit(_PERSON), 0))


def extract_name_words(person_names: Column) -> Column:
    """Return the distinct words in ``person_names``, along with their uppercase and capitalised variants."""
    words = flatten(transform(person_names, _split_name))
    case_variants = flatten(
        transform(words, lambda word: array(word, upper(word), initcap(word)))
    )
    return sort_array(array_distinct(case_variants), asc=False)


def extract_capitalised_words(text: Column) -> Column:
    """Extract the distinct capitalised words in a text as candidate names."""
    return array_distinct(
        regexp_extract_all(text, lit(_WORD_START + r"\p{Lu}[\p{L}\p{M}]++"), 0)
    )


def extract_labelled_numbers(text: Column) -> Column:
    """Extract numbers that match the card pattern but follow a label such as "order"."""
    label_pattern = (
        rf"(?i:\b{_any_of(_NUMBER_LABELS)}(?: (?:id|no\.?|number))?)[ :=#]{{1,3}}"
    )
    return regexp_extract_all(text, lit(f"{label_pattern}({PII_PATTERNS['card']})"), 1)


def mention_pattern(name_words: Column) -> Column:
    """Build a regex matching all PII mentions, including any whole-word occurrence of ``name_words``."""
    alternatives = concat_ws(
        "|", lit("|".join([*PII_PATTERNS.values(), _SECRET_VALUE])), name_words
    )
    return concat(lit(f"{_WORD_START}(?:"), alternatives, lit(f"){_WORD_END}"))


def classify_mention(mention: Column) -> Column:
    """Return the PII type of a non-name mention: the first matching key of ``PII_PATTERNS``, otherwise ``secret``."""
    type_matches = (
        when(mention.rlike(rf"\A(?:{pattern})\z"), pii_type)
        for pii_type, pattern in PII_PATTERNS.items()
    )
    return coalesce(*type_matches, lit("secret"))


def given_name_gender(word: Column, person_names: Column) -> Column:
    """Infer the gender of a word from ``person_names`` if it is a given name; return null for a family name.

    A given name is either listed in ``GIVEN_NAMES`` or the first word of a multi-word name. Gender is inferred from
    that list, then from a title, then from the final letter.
    """
    word = lower(word)
    gender_by_lookup = (
        when(word.isin(names.lower().split()), gender)
        for (_, gender), names in GIVEN_NAMES.items()
    )
    prefix = concat(word, lit(" "))
    matching_names = F.filter(
        person_names,
        lambda name: lower(array_join(_split_name(name), " ")).startswith(prefix),
    )
    gender_by_title = (
        when(
            array_join(matching_names, " ").rlike(
                rf"{_WORD_START}{_any_of(_TITLES[gender])}\.? "
            ),
            gender,
        )
        for gender in ("female", "male")
    )
    gender_by_suffix = when(
        word.rlike(f"[{_FEMALE_FINAL_LETTERS}]$"), "female"
    ).otherwise("male")
    return coalesce(
        *gender_by_lookup,
        *gender_by_title,
        when(size(matching_names) > 0, gender_by_suffix),
    )


def _split_name(name: Column) -> Column:
    """Split a name into words, dropping titles, initials and particles."""
    without_titles = regexp_replace(name, f"^(?:{_TITLE})++", "")
    return regexp_extract_all(without_titles, lit(r"(?<!\S)[\p{Lu}\p{Lo}][^\s.]++"), 0)
