SELECT word, list_transform(vector, lambda x: x / nrm) AS u
FROM (SELECT word, vector, sqrt(list_sum(list_transform(vector, lambda y: CAST(y AS DOUBLE) * y))) AS nrm
      FROM {stand_in_word_vectors})
