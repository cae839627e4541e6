-- Whether the row `span` of a table `spans` shares a character with a better row of its text.
EXISTS (
    SELECT 1 FROM spans rival
    WHERE rival.id = span.id AND rival.start_char < span.end_char AND span.start_char < rival.end_char
      AND (rival.precedence, rival.start_char - rival.end_char, rival.start_char, rival.label)
        < (span.precedence, span.start_char - span.end_char, span.start_char, span.label)
)
