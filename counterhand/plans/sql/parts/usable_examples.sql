SELECT example_id, intent, embedding::DOUBLE[] AS vector
FROM intent_examples
WHERE split = <argument> AND intent IS NOT NULL AND {{usable_vector}}
