"""Operations on text corpora, vectors and conversations for model training."""
