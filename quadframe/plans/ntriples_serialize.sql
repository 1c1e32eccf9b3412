WITH dq AS (SELECT DISTINCT g, s, p, o, o_kind, o_datatype, o_lang FROM quads)
SELECT g, s, p, o, o_kind, o_datatype, o_lang,
  (CASE WHEN starts_with(s, '_:') THEN s ELSE '<' || s || '>' END) || ' <' || p || '> ' ||
  (CASE WHEN o_kind = 'iri' THEN '<' || o || '>'
        WHEN o_kind = 'bnode' THEN o
        ELSE '"' || replace(replace(replace(replace(replace(o, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') || '"' ||
             (CASE WHEN o_lang <> '' THEN '@' || o_lang
                   WHEN o_datatype IN ('http://www.w3.org/2001/XMLSchema#string', '') THEN ''
                   ELSE '^^<' || o_datatype || '>' END)
   END) || ' .' AS line
FROM dq
