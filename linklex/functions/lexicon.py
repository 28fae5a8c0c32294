"""Built-in character sets and word lists."""

# Characters that separate raw tokens. Excludes vertical tab and no-break space.
WHITESPACE = " \t\n\r\f"

# Default delimiters for splitting titles into words.
DELIMITERS = " \t,;.?!-:@[](){}_*/"

# Separators for the strict tokenizer. The range U+0020 to U+003B includes digits and quotes.
STRICT_SEPARATORS = r"[\t\n\r\x20-\x3B?@\[\]{}_]"

# The twelve stop words excluded from the case-preserving word count.
COMMON_WORDS = (
    "the",
    "a",
    "an",
    "and",
    "of",
    "to",
    "in",
    "am",
    "is",
    "are",
    "at",
    "not",
)

# Default stop words: the standard 127-word English list.
STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
    she her hers herself it its itself they them their theirs themselves what which who whom
    this that these those am is are was were be been being have has had having do does did doing
    a an the and but if or because as until while of at by for with about against between into
    through during before after above below to from up down in out on off over under again
    further then once here there when where why how all any both each few more most other some
    such no nor not only own same so than too very s t can will just don should now
    """.split())
