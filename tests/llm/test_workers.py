import os
import subprocess
import sys
from pathlib import Path

import offerforge

# Only the process that starts the session finds the package; its workers get it from there.
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from offerforge.llm import queries
from offerforge.session import local_session
spark = local_session("local[4]")
for job in (queries.packed_documents, queries.whole_documents_packed, queries.token_records, queries.token_round_trip, queries.similar_documents,
            queries.nearest_vectors, queries.similar_vectors, queries.archived_pages, queries.document_languages, queries.filter_interactions):
    assert job(spark, sys.argv[2]).count() > 0, job
print("all ran")
"""


def test_workers_need_no_installed_package(sf0001, tmp_path):
    root = Path(offerforge.__file__).resolve().parents[1]
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and Path(p).resolve() != root]
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(root), sf0001], cwd=tmp_path, env=os.environ | {"PYTHONPATH": os.pathsep.join(paths)},
                          capture_output=True, text=True, timeout=600)
    assert done.stdout.strip().endswith("all ran"), done.stderr[-3000:]
