SELECT dataset, g, s, p, o, o_lang, CASE WHEN o_lang = '' THEN o_datatype END AS dtype
FROM quads
WHERE o_kind = 'literal'
