"""Agent entitlements from sign-in tokens, against a plain-Python decoder
and regex search."""

import base64
import json
import re

from strata.plans.access import GROUP_CLAIM, user_agent_entitlements_df

# Made-up rules: two of them grant the same agent.
RULES = [(1, "lab/(north|south)/staff", "botany"), (2, "library/.*/guest", "reading"), (3, "^zz", "botany")]


def _part(obj) -> str:
    return base64.urlsafe_b64encode(json.dumps(obj).encode()).decode().rstrip("=")


def _token(payload) -> str:
    return ".".join([_part({"alg": "none"}), _part(payload), "sig"])


def py_groups(token):
    try:
        head, body, sig = token.split(".")
        data = json.loads(base64.urlsafe_b64decode(body + "=" * (-len(body) % 4)))
    except Exception:
        return ""
    value = data.get(GROUP_CLAIM) if isinstance(data, dict) else None
    if value is None:
        return ""
    return ",".join(map(str, value)) if isinstance(value, list) else str(value)


def py_grants(signins, rules):
    out = []
    for sid, uid, token in signins:
        groups = py_groups(token) if token is not None else ""
        for rule_no, pattern, name in rules:
            if re.search(pattern, groups):
                out.append((sid, uid, groups, rule_no, name))
    return sorted(out)


# Made-up sign-in tokens: string and list claims, a missing claim, a
# truncated payload, a token of two parts, a NULL token and a hot group.
SIGNINS = [
    (1, "u1", _token({GROUP_CLAIM: "lab/north/staff", "sub": "u1"})),
    (2, "u2", _token({GROUP_CLAIM: ["x", "library/a/guest", "lab/south/staff"]})),
    (3, "u3", _token({"sub": "u3"})),
    (4, "u4", _token({GROUP_CLAIM: "lab/north/staff"})[:30] + ".sig"),
    (5, "u5", "only.two"),
    (6, "u6", None),
    (7, "u7", _token({GROUP_CLAIM: "LAB/NORTH/STAFF"})),
    (8, "u8", _token({GROUP_CLAIM: "zz lab/east/staff library/b/guest"})),
] + [(100 + i, f"h{i}", _token({GROUP_CLAIM: "lab/north/staff"})) for i in range(30)]


def test_entitlements_match_python(spark):
    signins = spark.createDataFrame(SIGNINS, "signin_id long, user_id string, token string")
    rules = spark.createDataFrame(RULES, "rule_no int, pattern string, agent_name string")
    got = user_agent_entitlements_df(signins, rules, rules.select("agent_name").distinct())
    assert sorted(map(tuple, got.collect())) == py_grants(SIGNINS, RULES)
