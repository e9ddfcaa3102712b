from fjordgraph.llm.tokens import default_tokenizer, encoder

from .conftest import prose


def test_pieces_give_the_ids_of_the_whole_text():
    # made-up texts with gaps, marks, digits and letters that encoders part in different ways
    texts = [prose(1, 400), "a\n b", "\n", "a  b \n c", "x² ½ Ⅷ 日本語 éa", "don't DON'T we'll", "<|endoftext|> a<|endoftext|>b", "12 345\n\n  x\ty\r\n z", "a_b _c", " ", ""]
    encode = encoder(default_tokenizer())
    whole = [encode.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        assert [list(memoryview(ids).cast("I")) for ids in encode(texts)] == whole
