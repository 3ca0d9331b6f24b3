SELECT DISTINCT unnest(list_filter(string_split_regex(search, '[ \t\n\r\x0B\f]+'), lambda t: t <> '')) AS word
FROM (SELECT search FROM menu_searches WHERE search IS NOT NULL
      UNION ALL SELECT search FROM nested_searches WHERE search IS NOT NULL)
