"""Tokenization, token classification and sentence splitting for short posts."""

from quillprint.functions import let

# Token alternatives in order of precedence: URL, mention, emoticon, number with separators,
# word with optional hyphens, ellipsis, any other non-whitespace character. The repeated groups
# use possessive quantifiers, so that long matches cannot overflow the regex engine's stack.
TOKEN_PATTERN = (
    r"https?://[^ \t\r\n]+"
    r"|@[\p{L}\p{N}_]+"
    r"|[:;]-?[()]+"
    r"|\p{Nd}+(?:[.,/]\p{Nd}+)++"
    r"|[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*+"
    r"|\.{2,}"
    r"|[^ \t\r\n]"
)
# Matches the same tokens as TOKEN_PATTERN, but tries plain words first and skips a trailing space.
_SCANNER_PATTERN = rf"(\p{{L}}++(?=[ .,!?])|{TOKEN_PATTERN}) ?"

BLANK, VISIBLE = r"[ \t\r\n]", r"[^ \t\r\n]"

_WORD_PATTERN = r"^\p{L}+\z"
_PUNCTUATION_PATTERN = r"^\p{P}+\z"
_NUMBER_PATTERN = r"^[-+±~]?[.,]*\p{Nd}[\p{Nd}.,]*(/[.,]*\p{Nd}[\p{Nd}.,]*)?\z"


def tokenize(text: str) -> str:
    """Split the text into an array of tokens; null text gives an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), r'{_SCANNER_PATTERN}', 1)"


def text_length(text: str) -> str:
    """Return the number of code points, or 0 for null text."""
    return f"coalesce(length({text}), 0L)"


def is_word(token: str) -> str:
    """Check whether the token consists of letters only."""
    return f"({token} RLIKE r'{_WORD_PATTERN}')"


def capitalize_first(word: str) -> str:
    """Uppercase the first letter of a word."""
    return f"concat(upper(left({word}, 1)), substr({word}, 2))"


def lowercase_first(word: str) -> str:
    """Lowercase the first letter of a word."""
    return f"concat(lower(left({word}, 1)), substr({word}, 2))"


def is_aligned(text: str, tokens: str) -> str:
    """Check whether the tokens concatenate to the text with its whitespace removed.

    There must be at least one token, and no token may be empty or contain whitespace.
    """
    return rf"""(size({tokens}) > 0 AND forall({tokens}, form -> form RLIKE r'^{VISIBLE}+\z')
        AND array_join({tokens}, '') = regexp_replace({text}, r'{BLANK}', '')) IS TRUE"""


def token_start_flags(tokens: str) -> str:
    """Return one flag per character of the concatenated tokens, true where a token starts."""
    flags = "array_prepend(array_repeat(false, length(form) - 1), true)"
    return f"flatten(transform({tokens}, form -> {flags}))"


def leading_whitespace(text: str, tokens: str) -> str:
    """Return the whitespace before each token in the text.

    The result is null if the tokens' total length differs from the text's non-whitespace length.
    """
    char_whitespace = rf"regexp_extract_all({text}, r'\G({BLANK}*+){VISIBLE}', 1)"
    token_whitespace = """if(size(aligned.blanks) = size(aligned.marks),
        filter(aligned.blanks, (blank, n) -> aligned.marks[n]), NULL)"""
    return let(
        "aligned",
        f"struct({char_whitespace} AS blanks, {token_start_flags(tokens)} AS marks)",
        token_whitespace,
    )


def token_kind(token: str) -> str:
    """Assign a token to exactly one class, checking common punctuation before any regex runs."""
    return f"""CASE
        WHEN {token} = '?' THEN 'question'
        WHEN {token} = '!' THEN 'exclamation'
        WHEN {token} IN ('.', ',') THEN 'punct'
        WHEN {is_word(token)} THEN 'alpha'
        WHEN {token} RLIKE r'{_PUNCTUATION_PATTERN}'
            THEN if(length({token}) > 1 AND contains({token}, ':'), 'emoticon', 'punct')
        WHEN {token} RLIKE r'{_NUMBER_PATTERN}' THEN 'number'
        WHEN octet_length({token}) > length({token}) THEN 'special'
        ELSE 'other' END"""


def sentence_ends(tokens: str) -> str:
    """Return the exclusive end index of each sentence in a token array from ``tokenize``.

    A sentence ends after a run of ``.``, ``!`` and ``?``, or at the end of the text.
    """
    # Letters sort after "@", so the first comparison short-circuits for most tokens.
    is_boundary = f"""this_token < '@' AND {_is_terminator("this_token")}
        AND NOT {_is_terminator(f"get({tokens}, token_idx + 1)")}"""
    boundaries = f"transform({tokens}, (this_token, token_idx) -> if({is_boundary}, token_idx + 1, NULL))"
    return f"array_compact(array_append({boundaries}, nullif(size({tokens}), 0)))"


def _is_terminator(token: str) -> str:
    # The first character is enough: in TOKEN_PATTERN, a token that starts with a terminator
    # contains only terminators.
    return f"contains('.!?', left({token}, 1))"
