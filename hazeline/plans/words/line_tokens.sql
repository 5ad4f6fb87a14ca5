SELECT line_id, position, word FROM line_words
