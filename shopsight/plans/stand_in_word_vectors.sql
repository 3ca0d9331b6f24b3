SELECT word,
       list_transform(range(16), lambda j:
         CAST((instr('0123456789abcdef', substr(md5(word), 2 * j + 1, 1)) - 1) * 16
              + (instr('0123456789abcdef', substr(md5(word), 2 * j + 2, 1)) - 1) - 127.5 AS FLOAT)) AS vector
FROM (
  SELECT DISTINCT unnest(list_filter(string_split_regex(clean, '[ \t\n\r\x0B\f]+'), lambda t: t <> '')) AS word
  FROM {clean_text}
)
