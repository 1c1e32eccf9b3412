SELECT g, s, p, o, o_kind, o_datatype, o_lang, list_sort(list(DISTINCT dataset)) AS datasets
FROM quads
GROUP BY g, s, p, o, o_kind, o_datatype, o_lang
