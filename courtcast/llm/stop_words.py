"""Stop words, whose frequency distinguishes prose from lists, menus and noise."""

# The most common articles, prepositions, conjunctions, pronouns and auxiliaries of each language.
_STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be but by for from had has have he his i in is it not of on or she "
    "that the their they this to was we were which will with you",
    "de": "als am an auch auf aus bei das dem den der des die ein eine einer er es für hat ich im "
    "in ist mit nach nicht sich sie sind und von war wird zu",
    "fr": "à au aux avec ce dans de des du elle en est et il je la le les mais ne nous on ou par "
    "pas plus pour que qui se son sont sur un une",
    "es": "a al como con de del el en es ha la las le lo los más no o para pero por que se su sus "
    "un una y",
}

# Encoded as UTF-8 because tasks tokenise text as bytes.
STOP_WORDS = frozenset(" ".join(_STOP_WORDS_BY_LANGUAGE.values()).encode().split())
