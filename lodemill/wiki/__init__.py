"""Wiki text processing: XML dump parsing, lemmatization, TF-IDF, topic modelling and page similarity."""
