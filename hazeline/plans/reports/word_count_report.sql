SELECT word, count(*) AS n FROM line_words GROUP BY word
