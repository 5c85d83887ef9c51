-- A lexicon without words.
SELECT '' AS form, '' AS lemma, '' AS pos WHERE false
