"""Text corpus preprocessing for language model training.

| Module | Operator |
| --- | --- |
| `embeddings` | Near-duplicate vector detection by cosine similarity |
| `jaccard` | Near-duplicate text detection by Jaccard similarity of word shingles |
| `toxicity` | Toxicity scoring and toxic sentence detection, trained on document labels |
| `quality` | Quality scoring with an additive model of text statistics |
| `urls` | URL filtering with allow/block rules and a trained model |
| `secrets` | Credential detection and redaction |
| `decontamination` | Detection of passages that overlap with a benchmark |
| `warc` | Writing, normalising, indexing and reading web archives |
| `chat` | Conversion of reply trees to formatted conversations with a loss mask |
| `pieces` | SentencePiece encoding and decoding |

`queries` applies each operator to its input table. Nothing outside this package depends on it.
"""
