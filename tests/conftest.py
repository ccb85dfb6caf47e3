import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])  # for the Python workers

from lurelens.functions.lexicon import LureGroup, Vocabulary
from lurelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "4"})
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lurelens-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def vocab():
    """A small lexicon and word lists made up for the tests."""
    groups = (
        LureGroup("financial_bait", "FINANCIAL_OR_CRYPTO_BAIT", True, False, ("passive income", "pasif gelir", "crypto signals")),
        LureGroup("phishing_threat", "PHISHING_URGENCY_THREAT", True, False, ("account will be closed", "within 24 hours")),
        LureGroup("engagement_bait", "ENGAGEMENT_OR_LINK_BAIT", False, False, ("giveaway", "link in bio")),
        LureGroup("prize_fee", "PRIZE_OR_FEE_BAIT", False, False, ("you won", "shipping fee")),
        LureGroup("urgency_bait", "URGENCY_LANGUAGE", False, True, ("act now", "urgent", "hemen")),
        LureGroup("fomo_trigger", "FOMO_TRIGGER", True, True, ("presale", "next big coin")),
        LureGroup("loss_aversion_trigger", "LOSS_AVERSION_TRIGGER", True, True, ("you will lose", "account suspended")),
        LureGroup("social_proof_trigger", "SOCIAL_PROOF_TRIGGER", True, True, ("everyone is joining",)),
        LureGroup("authority_impersonation", "AUTHORITY_IMPERSONATION", True, True, ("support team",)),
        LureGroup("wallet_verification", "WALLET_VERIFICATION_BAIT", True, False, ("verify your wallet",)),
        LureGroup("political_mobilization", "COORDINATED_AMPLIFICATION_LANGUAGE", True, False, ("wake up", "copy and spread")),
    )
    return Vocabulary(
        groups=groups,
        action_terms=("buy", "click", "dm", "join", "follow", "share", "tikla", "katil"),
        stop_terms=("the", "and", "for", "with", "this", "that", "you", "your", "bir", "ile"),
        weak_terms=("thanks", "happy birthday", "birthday", "happy", "png", "preview"),
    )
