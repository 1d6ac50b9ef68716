"""The category learner reaches high held-out accuracy when text and
category are related (made-up documents), and scores every text upload of
the stored tables."""

from __future__ import annotations

import hashlib

from fiscalflow.operators import categories


def test_holdout_accuracy_on_related_text(spark):
    # Made-up receipts: each category has its own vocabulary plus shared noise.
    vocab = {
        "Combustível": ["gasolina", "diesel", "etanol", "posto", "litros"],
        "Telefone": ["celular", "telefonia", "plano", "minutos", "chip"],
        "Aluguel": ["aluguel", "sala", "condominio", "imovel", "locacao"],
    }
    docs, registry = [], []
    uid = 0
    for category, words in vocab.items():
        for i in range(40):
            text = f"CUPOM FISCAL {i} {words[i % 5]} {words[(i + 2) % 5]} TOTAL R$ {i},00 loja {uid % 7}"
            content = text.encode()
            docs.append((uid, f"doc{uid}.pdf", "application/pdf", content))
            registry.append((uid + 1, category, hashlib.md5(content).hexdigest()))
            uid += 1
    docs_df = spark.createDataFrame(docs, "upload_id long, path string, mime string, content binary")
    reg_df = spark.createDataFrame(registry, "id long, tipo_despesa string, imagem_hash string")
    out = categories.learn_expense_categories(docs_df, reg_df)
    rows = out.collect()
    assert len(rows) == len(docs)
    assert {r.conjunto for r in rows} == {"treino", "teste"}
    assert categories.holdout_accuracy(out) >= 0.9


def test_scores_every_text_upload(spark, sf001):
    from fiscalflow.plans import documents

    out = documents.learn_expense_categories(spark, sf001).collect()
    text_uploads = documents.read_documents(spark, sf001).filter("kind IN ('xml', 'pdf')").count()
    assert len(out) == text_uploads
    assert all(r.categoria_prevista for r in out)
    assert all(0.0 < r.confianca <= 1.0 for r in out)


def test_no_training_rows_gives_no_predictions(spark):
    docs = spark.createDataFrame([(1, "a.pdf", "application/pdf", b"CUPOM gasolina")], "upload_id long, path string, mime string, content binary")
    reg = spark.createDataFrame([(1, None, None)], "id long, tipo_despesa string, imagem_hash string")
    rows = categories.learn_expense_categories(docs, reg).collect()
    assert [(r.conjunto, r.categoria_prevista, r.confianca) for r in rows] == [("novo", None, None)]
