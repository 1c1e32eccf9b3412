SELECT dataset, g, s, p, o, o_kind, o_datatype, o_lang
FROM quads
WHERE p IN ('http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://vocab.example.org/core#inScheme')
